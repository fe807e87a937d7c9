-- uses: scored
SELECT capacity_tier, count(*) AS count FROM scored GROUP BY ALL
