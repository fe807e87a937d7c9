-- uses: trailing_years as populations, scored
SELECT population AS end_quarter, person_name, owner_type, company_name, ticker, total_reported_transaction_value,
       filing_count, active_quarters, capacity_signal_score, capacity_tier
FROM scored NATURAL JOIN (
    SELECT population, person_name, company_name, ticker, count(DISTINCT owner_quarter) AS active_quarters FROM facts GROUP BY ALL
)
