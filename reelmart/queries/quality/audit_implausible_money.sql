-- uses: completed_movies
SELECT id, title, measure, amount::DOUBLE AS amount
FROM (
    SELECT id, title, unnest(['budget', 'revenue']) AS measure, unnest([budget, revenue]) AS amount
    FROM completed_movies WHERE release_date IS NOT NULL AND budget <> 0 AND revenue <> 0
)
WHERE amount < 100000
