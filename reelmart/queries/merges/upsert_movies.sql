-- uses: delivered_facts
SELECT d.id, d.title, d.date_id, d.budget::DOUBLE AS budget, d.revenue::DOUBLE AS revenue,
       CASE WHEN s.id IS NULL THEN 'inserted'
            WHEN s.title = d.title AND s.date_id = d.date_id AND s.budget = d.budget AND s.revenue = d.revenue
                THEN 'unchanged'
            ELSE 'updated' END AS action
FROM delivered_facts d LEFT JOIN wh_movies s ON s.id = d.id
UNION ALL
SELECT id, title, date_id, budget, revenue, 'kept' FROM wh_movies ANTI JOIN delivered_facts USING (id)
