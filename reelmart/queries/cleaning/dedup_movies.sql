-- uses: first_of_title
SELECT id, line_no, title, release_date, budget::DOUBLE AS budget, revenue::DOUBLE AS revenue FROM first_of_title
