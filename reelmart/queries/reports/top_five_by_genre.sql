-- uses: rank_by_genre
SELECT genre_name, genre_rank, movie_id, title, revenue FROM rank_by_genre WHERE genre_rank <= 5
