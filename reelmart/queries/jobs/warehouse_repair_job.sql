WITH names(kind, member, name) AS (
    SELECT 'genres', genre_id, lower(trim(genre_name, ' ')) FROM wh_genres
    UNION ALL SELECT 'companies', company_id, lower(trim(company_name, ' ')) FROM wh_companies
), members AS (
    SELECT kind, member, if(name NOT IN ('', 'nan'), min(member) OVER (PARTITION BY kind, name), NULL) AS survivor
    FROM names
), links(kind, movie_id, member) AS (
    SELECT 'genres', movie_id, genre_id FROM wh_movie_genres
    UNION ALL SELECT 'companies', movie_id, company_id FROM wh_movie_companies
), outcomes(table_name, becomes, is_repointed) AS (
    SELECT 'wh_movies', id::VARCHAR, false FROM wh_movies
    UNION ALL SELECT 'wh_ratings', m.id::VARCHAR, false FROM wh_ratings r LEFT JOIN wh_movies m ON m.id = r.id
    UNION ALL SELECT 'wh_' || kind, survivor::VARCHAR, false FROM members
    UNION ALL
    SELECT 'wh_movie_' || kind, m.id || '/' || survivor, survivor IS DISTINCT FROM member
    FROM links LEFT JOIN members USING (kind, member) LEFT JOIN wh_movies m ON m.id = movie_id
)
SELECT table_name, count(is_repointed) AS rows_before, rows_before - count(becomes) AS quarantined,
       count(becomes) - count(DISTINCT becomes) AS merged, count(becomes) FILTER (is_repointed) AS repointed,
       count(DISTINCT becomes) AS rows_after
FROM unnest(['wh_movies', 'wh_ratings', 'wh_genres', 'wh_companies', 'wh_movie_genres', 'wh_movie_companies'])
    AS stored(table_name)
LEFT JOIN outcomes USING (table_name)
GROUP BY table_name
