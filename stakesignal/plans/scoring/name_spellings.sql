-- uses: owner_rows, header_rows
SELECT 'owner' AS party, raw.rptownername AS raw_name, count(*) AS row_count, person_name AS name FROM owner_rows GROUP BY ALL
UNION ALL
SELECT 'issuer', raw.issuername, count(*), company_name FROM header_rows GROUP BY ALL
