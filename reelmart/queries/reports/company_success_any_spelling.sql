WITH companies AS (
    SELECT company_id, arg_min(company_name, company_id) OVER (PARTITION BY lower(trim(company_name, ' '))) AS name
    FROM wh_companies WHERE lower(company_name) <> 'nan'
)
SELECT name AS company_name, count(*) AS num_movies,
       ((20000 * count(*) FILTER (revenue > budget) + count(*)) // (2 * count(*))) / 100 AS success_rate,
       sum(revenue)::DOUBLE AS total_revenue
FROM (SELECT DISTINCT movie_id AS id, name FROM wh_movie_companies JOIN companies USING (company_id))
JOIN wh_movies USING (id)
GROUP BY name
