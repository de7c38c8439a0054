-- uses: dim_genre
SELECT genre_id, genre_name, false AS is_new FROM wh_genres
UNION ALL
SELECT (SELECT coalesce(max(genre_id), 0) FROM wh_genres) + row_number() OVER (ORDER BY genre_name),
       genre_name, true
FROM dim_genre ANTI JOIN wh_genres USING (genre_name)
