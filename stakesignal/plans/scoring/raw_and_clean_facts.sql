-- The untouched facts, and as a second population those of the winning rows of filings that aren't restated.
-- uses: facts, amendment_links, current_lines
SELECT struct_pack(person_name, owner_type, company_name, ticker) AS record, *
FROM (
    FROM facts
    UNION ALL BY NAME
    SELECT 'clean' AS population, accession_number, person_name, owner_type, role_score, trans_code,
           coalesce(company_name, 'Nan') AS company_name, coalesce(ticker, 'NAN') AS ticker, coalesce(amount, 0) AS amount
    FROM owner_history_upsert
    LEFT JOIN filing_history_upsert USING (accession_number)
    LEFT JOIN current_lines USING (accession_number)
    WHERE accession_number NOT IN (SELECT amended_accession FROM amendment_links WHERE amended_accession IS NOT NULL)
)
