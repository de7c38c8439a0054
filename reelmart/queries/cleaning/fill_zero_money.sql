-- uses: first_of_title, completed_movies
SELECT id, c.budget::DOUBLE AS budget, c.revenue::DOUBLE AS revenue,
       c.budget <> m.budget AS budget_filled, c.revenue <> m.revenue AS revenue_filled
FROM first_of_title m JOIN completed_movies c USING (id)
