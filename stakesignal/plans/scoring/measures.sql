-- The nine measures. Decimals become doubles by way of text, which rounds correctly.
-- uses: grouped_facts
SELECT population, record,
       sum(amount)::VARCHAR::DOUBLE AS total_reported_transaction_value,
       max(amount)::VARCHAR::DOUBLE AS max_transaction_value,
       sum(if(trans_code IN ('P', 'S'), amount, 0))::VARCHAR::DOUBLE AS open_market_transaction_value,
       sum(if(trans_code = 'A', amount, 0))::VARCHAR::DOUBLE AS grant_award_value,
       sum(if(trans_code = 'M', amount, 0))::VARCHAR::DOUBLE AS option_exercise_value,
       sum(if(trans_code = 'G', amount, 0))::VARCHAR::DOUBLE AS gift_value,
       count(trans_code) AS transaction_count,
       count(DISTINCT accession_number) AS filing_count,
       max(role_score) AS role_score,
       sum(amount) AS exact_total,
       sum(if(trans_code IN ('P', 'S'), amount, 0)) AS exact_market
FROM grouped_facts
GROUP BY population, record
