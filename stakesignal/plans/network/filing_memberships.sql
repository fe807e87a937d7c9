-- uses: owner_rows
SELECT DISTINCT rptownercik, accession_number AS shared FROM owner_rows WHERE rptownercik IS NOT NULL
