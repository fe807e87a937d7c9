-- uses: measures
SELECT record.*, transaction_count FROM measures
