-- Each raw movie record typed; what is empty or unreadable is null.
SELECT line_no, $id(m.id) AS id, nullif(title, '') AS title, $date(m.release_date) AS release_date,
       $money(m.budget) AS budget, $money(m.revenue) AS revenue, nullif(m.id, '') AS raw_id
FROM movies_main m
