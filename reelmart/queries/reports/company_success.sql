-- The rate is rounded half up in whole numbers.
-- uses: stored_companies
SELECT company_name, count(*) AS num_movies,
       (20000 * count(*) FILTER (revenue > budget) + count(*)) // (2 * count(*)) / 100 AS success_rate,
       sum(revenue)::DOUBLE AS total_revenue
FROM wh_movies JOIN stored_companies USING (id) GROUP BY company_name
