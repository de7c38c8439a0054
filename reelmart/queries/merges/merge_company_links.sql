-- uses: delivered_names, merge_company_keys
SELECT movie_id, company_id, false AS is_new FROM wh_movie_companies
UNION ALL
SELECT *, true FROM (
    SELECT movie_id, min(company_id)
    FROM delivered_names JOIN merge_company_keys ON company_name = name
    WHERE kind = 'company' GROUP BY movie_id, name
    EXCEPT
    SELECT movie_id, company_id FROM wh_movie_companies
)
