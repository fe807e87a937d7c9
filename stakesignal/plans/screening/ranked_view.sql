-- uses: screened_records
SELECT row_number() OVER (ORDER BY capacity_signal_score DESC, person_name, owner_type, company_name, ticker) AS list_position,
       person_name, owner_type, company_name, ticker, capacity_signal_score, capacity_tier, total_reported_transaction_value,
       open_market_transaction_value, max_transaction_value, filing_count, role_score, why_surfaced
FROM screened_records
