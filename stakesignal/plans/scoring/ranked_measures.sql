-- uses: measures
SELECT record.*, total_reported_transaction_value, open_market_transaction_value, max_transaction_value, filing_count, role_score
FROM measures
