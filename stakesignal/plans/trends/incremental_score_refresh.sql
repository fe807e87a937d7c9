-- uses: quarters_to_date as populations, scored
SELECT population AS as_of_quarter, person_name, owner_type, company_name, ticker, total_reported_transaction_value,
       transaction_count, filing_count, capacity_signal_score, capacity_tier
FROM scored
