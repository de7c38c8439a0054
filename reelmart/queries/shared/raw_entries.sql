-- Each entry of each well-formed raw pair list.
WITH lists AS (
    SELECT 'country' AS kind, 'iso_3166_1' AS code_key, id, production_countries AS text FROM movie_extended
    UNION ALL
    SELECT 'language', 'iso_639_1', id, spoken_languages FROM movie_extended
), dicts AS (
    SELECT *, unnest(regexp_extract_all(text, $$\{(?:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|[^}'"])*\}$$)) AS dict
    FROM lists WHERE $is_pair_list(text)
), tokens AS (
    SELECT *, [if(token = 'None', NULL, coalesce(list_aggregate([
                   CASE WHEN regexp_full_match(part, '\\[xuU].+') THEN chr(('0x' || part[3:])::INTEGER)
                        WHEN regexp_full_match(part, $$\\[\\'"nrt]$$)
                            THEN translate(part[2:], 'nrt', chr(10) || chr(13) || chr(9))
                        ELSE part END
                   FOR part IN regexp_extract_all(
                       token[2:-2], '\\x[[:xdigit:]]{2}|\\u[[:xdigit:]]{4}|\\U[[:xdigit:]]{8}|\\.|[^\\]+')
               ], 'string_agg', ''), ''))
               FOR token IN regexp_extract_all(dict, $$'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|None$$)] AS items
    FROM dicts
)
SELECT kind, code_key, $id(id) AS movie_id,
       [items[i + 1] FOR i IN range(1, len(items), 2) IF items[i] = code_key][-1] AS code,
       [items[i + 1] FOR i IN range(1, len(items), 2) IF items[i] = 'name'][-1] AS name
FROM tokens
