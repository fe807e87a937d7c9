-- The fact table of each population.
-- uses: populations, header_rows, owner_rows, line_rows
SELECT o.population, o.accession_number, rptownercik, issuercik, nonderiv_trans_sk,
       person_name, owner_type, coalesce(company_name, 'Nan') AS company_name, coalesce(ticker, 'NAN') AS ticker,
       role_score, trans_code, coalesce(transaction_type, 'Other') AS transaction_type,
       coalesce(transaction_value, 0) AS transaction_value, coalesce(amount, 0) AS amount,
       o.archive_quarter AS owner_quarter, t.archive_quarter AS line_quarter, t.received_at AS line_received_at
FROM (FROM owner_rows JOIN populations USING (archive_quarter)) o
LEFT JOIN (FROM header_rows JOIN populations USING (archive_quarter)) s
    ON s.population = o.population AND s.accession_number IS NOT DISTINCT FROM o.accession_number
LEFT JOIN (FROM line_rows JOIN populations USING (archive_quarter)) t
    ON t.population = o.population AND t.accession_number IS NOT DISTINCT FROM o.accession_number
