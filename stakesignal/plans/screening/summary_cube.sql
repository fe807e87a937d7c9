-- uses: scored
SELECT coalesce(s.owner_type, 'All') AS owner_type, coalesce(s.capacity_tier, 'All') AS capacity_tier,
       coalesce(role_score::VARCHAR, 'All') AS role_level, count(*) AS record_count,
       count(DISTINCT person_name) AS person_count, sum(round(capacity_signal_score * 10)) / (10 * count(*)) AS mean_score,
       median(total_reported_transaction_value) AS median_total_value
FROM scored s
GROUP BY CUBE (s.owner_type, s.capacity_tier, role_score)
HAVING count(*) > 0
