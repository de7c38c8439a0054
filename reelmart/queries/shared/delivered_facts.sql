-- The cleaned movies with exact money, their date and its key.
-- uses: completed_movies
SELECT id, title, release_date, strftime(release_date, '%Y%m%d')::INTEGER AS date_id, budget, revenue
FROM completed_movies
WHERE release_date IS NOT NULL AND budget >= 100000 AND revenue >= 100000
