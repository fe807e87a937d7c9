-- uses: owner_rows, header_rows
SELECT o.accession_number, rptownercik, issuercik, person_name, owner_type,
       coalesce(company_name, 'Nan') AS company_name, coalesce(ticker, 'NAN') AS ticker, role_score
FROM owner_rows o LEFT JOIN header_rows s ON s.accession_number IS NOT DISTINCT FROM o.accession_number
