-- uses: revenue_yearly, revenue_monthly, monthly_change_in_year, monthly_change_continuous
-- uses: revenue_year_over_year, sequential_movie_performance, rank_by_genre, top_five_by_genre
-- uses: rank_by_year, top_five_by_year, company_success, genre_gross
SELECT 'revenue_yearly' AS report, count(*) AS row_count, sum(total_revenue) AS revenue_sum FROM revenue_yearly
UNION ALL SELECT 'revenue_monthly', count(*), sum(total_revenue) FROM revenue_monthly
UNION ALL SELECT 'monthly_change_in_year', count(*), sum(total_revenue) FROM monthly_change_in_year
UNION ALL SELECT 'monthly_change_continuous', count(*), sum(total_revenue) FROM monthly_change_continuous
UNION ALL SELECT 'revenue_year_over_year', count(*), sum(total_revenue) FROM revenue_year_over_year
UNION ALL SELECT 'sequential_movie_performance', count(*), sum(revenue) FROM sequential_movie_performance
UNION ALL SELECT 'rank_by_genre', count(*), sum(revenue) FROM rank_by_genre
UNION ALL SELECT 'top_five_by_genre', count(*), sum(revenue) FROM top_five_by_genre
UNION ALL SELECT 'rank_by_year', count(*), sum(revenue) FROM rank_by_year
UNION ALL SELECT 'top_five_by_year', count(*), sum(revenue) FROM top_five_by_year
UNION ALL SELECT 'company_success', count(*), sum(total_revenue) FROM company_success
UNION ALL SELECT 'genre_gross', count(*), sum(total_revenue) FROM genre_gross
