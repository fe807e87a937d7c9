-- uses: facts
SELECT line_quarter AS archive_quarter, owner_type, transaction_type, count(*) AS fact_count,
       count(*) FILTER (transaction_value = 0) AS zero_value_count, sum(amount)::VARCHAR::DOUBLE AS total_value,
       sum(if(trans_code IN ('P', 'S', 'A', 'M', 'G'), 0, amount))::VARCHAR::DOUBLE AS unbucketed_value,
       total_value / nullif(sum(sum(amount)) OVER (PARTITION BY line_quarter, owner_type), 0)::VARCHAR::DOUBLE AS value_share
FROM facts
WHERE nonderiv_trans_sk IS NOT NULL
GROUP BY line_quarter, owner_type, transaction_type
