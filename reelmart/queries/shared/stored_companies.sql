SELECT DISTINCT movie_id AS id, company_name FROM wh_movie_companies JOIN wh_companies USING (company_id)
WHERE lower(company_name) <> 'nan'
