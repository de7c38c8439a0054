-- uses: first_of_id, typed_movies
SELECT id, line_no, title, release_date, budget::DOUBLE AS budget, revenue::DOUBLE AS revenue, num_records
FROM first_of_id JOIN (SELECT id, count(*) AS num_records FROM typed_movies GROUP BY id) USING (id)
