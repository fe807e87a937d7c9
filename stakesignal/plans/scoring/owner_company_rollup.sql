-- uses: measures
SELECT record.*, * EXCLUDE (population, record, exact_total, exact_market) FROM measures
