-- arg_max skips the rows in which its first argument is null.
-- uses: parsed_movies
SELECT id, arg_max(title, line_no) AS title, arg_max(release_date, line_no) AS release_date,
       arg_max(budget::DOUBLE, line_no) AS budget, arg_max(revenue::DOUBLE, line_no) AS revenue,
       count(*) AS num_records
FROM parsed_movies WHERE id IS NOT NULL GROUP BY id
