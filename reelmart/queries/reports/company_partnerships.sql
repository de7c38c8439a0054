-- uses: stored_companies
SELECT a.company_name AS company_a, b.company_name AS company_b, count(*) AS num_movies,
       count(*) FILTER (revenue > budget) AS num_successes, sum(revenue)::DOUBLE AS total_revenue
FROM wh_movies JOIN stored_companies a USING (id) JOIN stored_companies b USING (id)
WHERE a.company_name < b.company_name GROUP BY ALL HAVING count(*) >= 2
