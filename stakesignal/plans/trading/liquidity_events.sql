-- uses: current_lines, owner_history_upsert
WITH sales AS (
    SELECT rptownercik, t.issuercik, accession_number, trade_date, amount,
           trade_date - lag(trade_date) OVER (PARTITION BY rptownercik, t.issuercik ORDER BY trade_date) AS gap
    FROM current_lines t JOIN owner_history_upsert USING (accession_number)
    WHERE transaction_type = 'Open Market Sale' AND transaction_value > 0 AND t.issuercik IS NOT NULL AND trade_date IS NOT NULL
)
SELECT rptownercik, issuercik, min(trade_date) AS first_sale_date, max(trade_date) AS last_sale_date,
       count(*) AS trade_count, count(DISTINCT accession_number) AS filing_count, sum(amount)::VARCHAR::DOUBLE AS sale_value
FROM (SELECT *, sum(if(gap > 30, 1, 0)) OVER (PARTITION BY rptownercik, issuercik ORDER BY trade_date) AS spell FROM sales)
GROUP BY rptownercik, issuercik, spell
HAVING sum(amount) >= 1000000
