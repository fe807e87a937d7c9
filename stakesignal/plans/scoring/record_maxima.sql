-- uses: measures
SELECT record.*, max_transaction_value, role_score FROM measures
