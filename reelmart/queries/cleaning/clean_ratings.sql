-- uses: rating_documents, delivered_facts
SELECT DISTINCT id, avg_rating, total_ratings, std_dev, last_rated
FROM rating_documents WHERE id IN (SELECT id FROM delivered_facts)
