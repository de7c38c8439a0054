-- uses: parsed_movies
SELECT line_no, id, title, release_date, coalesce(budget, 0) AS budget, coalesce(revenue, 0) AS revenue, raw_id
FROM parsed_movies
