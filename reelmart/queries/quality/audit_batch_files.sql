-- uses: batch_records
SELECT batch_no, if(bool_or(contains(line_text, chr(65533))), 'unreadable', 'read') AS status,
       count(*) FILTER (line_no > 1) AS num_lines, num_lines - count(place) AS skipped_lines,
       count(place) AS num_records, count(place) - count(id) AS invalid_ids,
       count(id) FILTER (place = 1) AS first_records, count(id) FILTER (place > 1) AS repeated_ids
FROM budget_batches
LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_no, line_no) AS place FROM batch_records
) USING (batch_no, line_no)
GROUP BY batch_no
