SELECT *, year(full_date)::INTEGER AS year, month(full_date)::INTEGER AS month
FROM (
    SELECT *, try_strptime(date_id::VARCHAR, '%Y%m%d')::DATE AS full_date
    FROM wh_movies WHERE date_id BETWEEN 10000000 AND 99999999
)
WHERE full_date IS NOT NULL
