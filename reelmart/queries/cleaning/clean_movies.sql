-- uses: delivered_facts
SELECT id, title, release_date, budget::DOUBLE AS budget, revenue::DOUBLE AS revenue FROM delivered_facts
