-- uses: scored
SELECT owner_type, count(*) AS count FROM scored GROUP BY ALL
