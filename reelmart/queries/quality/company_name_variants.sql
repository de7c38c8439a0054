WITH companies AS (
    SELECT company_id, company_name, min(company_id) OVER alike AS canonical_id, count(*) OVER alike AS group_size
    FROM wh_companies WHERE company_name IS NOT NULL
    WINDOW alike AS (PARTITION BY lower(trim(company_name, ' ')))
)
SELECT c.*, (SELECT count(DISTINCT movie_id) FROM companies m JOIN wh_movie_companies USING (company_id)
             WHERE m.canonical_id = c.canonical_id) AS group_movies
FROM companies c WHERE group_size > 1
