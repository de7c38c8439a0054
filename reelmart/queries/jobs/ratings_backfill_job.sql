-- uses: rating_documents, stored_ratings
WITH loads AS (
    SELECT id, exported_on, total_ratings, (avg_rating, total_ratings, std_dev, last_rated)::VARCHAR AS content
    FROM rating_documents WHERE id IN (SELECT id FROM wh_movies)
    QUALIFY row_number() OVER (
        PARTITION BY id, exported_on ORDER BY last_rated DESC, total_ratings DESC, avg_rating DESC, std_dev DESC
    ) = 1
    UNION ALL
    SELECT id, NULL, total_ratings, (avg_rating, total_ratings, std_dev, last_rated)::VARCHAR
    FROM stored_ratings
), steps AS (
    SELECT *, lag(content) OVER days AS earlier,
           coalesce(total_ratings, 0) - coalesce(lag(total_ratings) OVER days, 0) AS new_votes
    FROM loads WINDOW days AS (PARTITION BY id ORDER BY exported_on NULLS FIRST)
), changes AS (
    SELECT exported_on, any_value(refused) AS refused, count(id) FILTER (earlier IS NULL) AS inserted,
           count(id) FILTER (earlier <> content) AS updated, count(id) FILTER (earlier = content) AS unchanged,
           coalesce(sum(new_votes), 0) AS new_votes
    FROM (
        SELECT exported_on, count(*) - count(m.id) AS refused
        FROM ratings LEFT JOIN wh_movies m ON m.id = movie_id GROUP BY exported_on
    ) LEFT JOIN steps USING (exported_on)
    GROUP BY exported_on
)
SELECT * EXCLUDE (new_votes),
       ((SELECT count(*) FROM wh_ratings) + sum(inserted) OVER so_far)::BIGINT AS rows_after,
       ((SELECT coalesce(sum(total_ratings), 0) FROM wh_ratings) + sum(new_votes) OVER so_far)::BIGINT AS votes_after
FROM changes WINDOW so_far AS (ORDER BY exported_on)
