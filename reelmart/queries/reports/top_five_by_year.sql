-- uses: rank_by_year
SELECT year, year_rank, movie_id, title, revenue FROM rank_by_year WHERE year_rank <= 5
