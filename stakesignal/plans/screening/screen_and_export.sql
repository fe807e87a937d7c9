-- uses: screened_records
FROM screened_records
