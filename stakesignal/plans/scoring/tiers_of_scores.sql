-- uses: scored
SELECT capacity_signal_score, capacity_tier, count(*) AS row_count FROM scored GROUP BY ALL
