-- uses: measures
SELECT record.*, filing_count FROM measures
