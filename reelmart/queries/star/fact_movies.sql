-- uses: delivered_facts
SELECT id, title, date_id, budget::DOUBLE AS budget, revenue::DOUBLE AS revenue FROM delivered_facts
