-- uses: grouped_facts
WITH totals AS (
    SELECT record, line_received_at, sum(sum(amount)) OVER (PARTITION BY record ORDER BY line_received_at) AS so_far
    FROM grouped_facts WHERE line_received_at IS NOT NULL GROUP BY record, line_received_at
)
SELECT record.*, threshold::BIGINT AS threshold, min(line_received_at) AS reached_at,
       first(so_far ORDER BY line_received_at)::VARCHAR::DOUBLE AS running_total
FROM totals JOIN (VALUES (100000), (1000000)) AS limits(threshold) ON so_far >= threshold
GROUP BY record, threshold
