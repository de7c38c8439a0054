-- uses: raw_names, raw_entries
WITH texts(column_name, text_value, max_chars) AS (
    SELECT 'title', title, 255 FROM movies_main
    UNION ALL SELECT kind || '_name', name, 255 FROM raw_names
    UNION ALL SELECT kind || '_name', name, 255 FROM raw_entries
    UNION ALL SELECT code_key, code, 3 FROM raw_entries
)
SELECT column_name, text_value, length(text_value)::INTEGER AS num_chars, max_chars, count(*) AS occurrences
FROM texts WHERE length(text_value) > max_chars GROUP BY ALL
