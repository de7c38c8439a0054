-- uses: dated_movies, delivered_facts
WITH movies AS (
    SELECT s.id IS NOT NULL AS was_stored, date_trunc('month', o.full_date) AS old_month,
           date_trunc('month', coalesce(d.release_date, o.full_date)) AS new_month,
           coalesce(s.revenue, 0) AS old_revenue, coalesce(d.revenue, s.revenue, 0) AS new_revenue
    FROM wh_movies s LEFT JOIN dated_movies o ON o.id = s.id FULL JOIN delivered_facts d ON d.id = s.id
), sides AS (
    SELECT *, old_month IS NOT DISTINCT FROM period AS was_in, new_month IS NOT DISTINCT FROM period AS is_in
    FROM (SELECT *, unnest(list_distinct([old_month, new_month])) AS period FROM movies)
)
SELECT year(period)::INTEGER AS year, month(period)::INTEGER AS month,
       sum(if(was_in, old_revenue, 0))::DOUBLE AS revenue_before,
       sum(if(was_stored, 0, new_revenue))::DOUBLE AS added,
       sum(if(was_stored AND NOT was_in, new_revenue, 0))::DOUBLE AS moved_in,
       sum(if(is_in, 0, old_revenue))::DOUBLE AS moved_out,
       sum(if(was_in AND is_in, new_revenue - old_revenue, 0))::DOUBLE AS revised,
       sum(if(is_in, new_revenue, 0))::DOUBLE AS revenue_after
FROM sides GROUP BY period
