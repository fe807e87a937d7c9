-- uses: line_rows
SELECT accession_number, count(*) AS line_count, sum(amount)::VARCHAR::DOUBLE AS transaction_value,
       max(line_rows.transaction_value) AS largest_value
FROM line_rows GROUP BY accession_number
