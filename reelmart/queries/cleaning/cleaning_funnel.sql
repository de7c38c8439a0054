-- uses: movie_rejects
WITH removed AS (
    SELECT step_no, step, count(reason) AS rows_removed, (SELECT count(*) FROM movies_main) AS delivered
    FROM (VALUES (1, 'invalid_id'), (2, 'duplicate_id'), (3, 'missing_title'), (4, 'duplicate_title'),
                 (5, 'missing_date'), (6, 'zero_money'), (7, 'below_threshold')) steps(step_no, step)
    LEFT JOIN movie_rejects ON reason = step
    GROUP BY step_no, step
), remaining AS (
    SELECT *, (delivered - sum(rows_removed) OVER (ORDER BY step_no))::BIGINT AS rows_out FROM removed
)
SELECT step_no, step, rows_out + rows_removed AS rows_in, rows_removed, rows_out,
       100 * rows_out / nullif(delivered, 0) AS remaining_pct
FROM remaining
