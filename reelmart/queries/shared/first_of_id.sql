-- uses: typed_movies
SELECT * FROM typed_movies WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1
