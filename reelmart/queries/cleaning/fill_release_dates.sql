-- uses: dedup_movies, first_hits
SELECT id, line_no, title, coalesce(m.release_date, h.release_date) AS release_date, m.budget, m.revenue,
       if(m.release_date IS NULL, 'search', 'file') AS date_source
FROM dedup_movies m LEFT JOIN first_hits h USING (title)
WHERE coalesce(m.release_date, h.release_date) IS NOT NULL
