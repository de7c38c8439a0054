-- uses: dim_production_company
SELECT company_id, company_name, false AS is_new FROM wh_companies
UNION ALL
SELECT (SELECT coalesce(max(company_id), 0) FROM wh_companies) + row_number() OVER (ORDER BY company_name),
       company_name, true
FROM dim_production_company ANTI JOIN wh_companies USING (company_name)
