-- uses: current_lines
FROM current_lines
WHERE transaction_type IN ('Open Market Purchase', 'Open Market Sale') AND price > 0
  AND issuercik IS NOT NULL AND trade_date IS NOT NULL
