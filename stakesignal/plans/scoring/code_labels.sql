-- uses: line_rows
SELECT trans_code, transaction_type, count(*) AS row_count FROM line_rows GROUP BY ALL
