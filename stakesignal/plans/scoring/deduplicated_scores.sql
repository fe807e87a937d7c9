-- uses: raw_and_clean_facts as grouped_facts, scored
SELECT person_name, owner_type, company_name, ticker, c.total_reported_transaction_value,
       c.transaction_count, c.filing_count, c.capacity_signal_score, c.capacity_tier,
       r.total_reported_transaction_value AS raw_total_value, r.capacity_signal_score AS raw_score
FROM (FROM scored WHERE population = 'clean') c
LEFT JOIN (FROM scored WHERE population = 'all') r USING (person_name, owner_type, company_name, ticker)
