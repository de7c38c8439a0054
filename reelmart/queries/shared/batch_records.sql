WITH split AS (
    SELECT batch_no, line_no,
           [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] AS fields
    FROM budget_batches
    WHERE line_no > 1 AND line_text <> ''
      AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){1,5}')
      AND batch_no NOT IN (SELECT batch_no FROM budget_batches WHERE contains(line_text, chr(65533)))
), named AS (
    SELECT batch_no, line_no, fields[1] AS id, fields[2] AS title, fields[3] AS release_date,
           fields[4] AS budget, fields[5] AS revenue
    FROM split
)
SELECT batch_no, line_no, $id(n.id) AS id, nullif(title, '') AS title, $date(n.release_date) AS release_date,
       $money(n.budget) AS budget, $money(n.revenue) AS revenue
FROM named n
