SELECT title, $date(h.release_date) AS release_date,
       $number(budget) AS budget, $number(revenue) AS revenue
FROM search_hits h
QUALIFY row_number() OVER (PARTITION BY title ORDER BY hit_rank, log_no) = 1
