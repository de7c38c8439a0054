SELECT id, $number(avg_rating) AS avg_rating, total_ratings,
       $number(std_dev) AS std_dev, last_rated
FROM wh_ratings
