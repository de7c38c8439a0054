-- uses: delivered_facts
SELECT date_id, d AS full_date, year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter,
       month(d)::INTEGER AS month, monthname(d) AS month_name, day(d)::INTEGER AS day,
       weekofyear(d)::INTEGER AS week_of_year, dayofweek(d)::INTEGER + 1 AS day_of_week,
       dayname(d) AS day_name, isodow(d) >= 6 AS is_weekend
FROM (SELECT DISTINCT date_id, release_date AS d FROM delivered_facts)
