-- uses: batch_records
SELECT * REPLACE (budget::DOUBLE AS budget, revenue::DOUBLE AS revenue) FROM batch_records
