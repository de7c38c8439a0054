WITH split AS (
    SELECT doc_id, content, regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS content FROM documents)
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM placed
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (SELECT * FROM windows WHERE len(run) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
         range(5) steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT (base_failed OR 100 * n_symbols > 25 * n_words OR 100 * n_dup_lines > 15 * n_words
            OR 100 * len(regexp_extract_all(content, '\p{Lu}')) > 40 * word_chars
            OR 100 * len(regexp_extract_all(content, '[0-9]')) > 50 * word_chars
            OR word_chars < 2 * n_words) AS kept
FROM split LEFT JOIN repeated USING (doc_id)
