-- uses: clean_ratings
SELECT * FROM clean_ratings
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY last_rated DESC, total_ratings DESC, avg_rating DESC, std_dev DESC) = 1
