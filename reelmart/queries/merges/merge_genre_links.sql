-- uses: delivered_names, merged_genres
WITH links AS (
    SELECT movie_id, genre_id, false AS is_new FROM wh_movie_genres
    UNION ALL
    SELECT *, true FROM (
        SELECT movie_id, min(genre_id)
        FROM delivered_names JOIN merged_genres ON genre_name = name
        WHERE kind = 'genre' GROUP BY movie_id, name
        EXCEPT
        SELECT movie_id, genre_id FROM wh_movie_genres
    )
)
SELECT movie_id, genre_id, genre_name, links.is_new FROM links LEFT JOIN merged_genres USING (genre_id)
