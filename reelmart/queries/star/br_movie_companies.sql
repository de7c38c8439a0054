-- uses: delivered_names, dim_production_company
SELECT movie_id, company_id
FROM delivered_names JOIN dim_production_company ON company_name = name WHERE kind = 'company'
