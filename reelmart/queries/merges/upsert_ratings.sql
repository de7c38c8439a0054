-- uses: dim_ratings, stored_ratings
SELECT *, if(id IN (SELECT id FROM wh_ratings), 'replaced', 'inserted') AS action FROM dim_ratings
UNION ALL
SELECT *, 'kept' FROM stored_ratings ANTI JOIN dim_ratings USING (id)
