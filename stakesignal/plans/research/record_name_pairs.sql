-- Every two named records at the same known company.
-- uses: owner_company_rollup
SELECT company_name, ticker, a.person_name AS name_a, b.person_name AS name_b,
       a.total_reported_transaction_value + b.total_reported_transaction_value AS combined_value,
       lower(name_a) AS text_a, lower(name_b) AS text_b
FROM owner_company_rollup a JOIN owner_company_rollup b USING (company_name, ticker)
WHERE name_a < name_b AND 'Nan' NOT IN (name_a, name_b, company_name)
