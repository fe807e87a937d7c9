-- uses: owner_rows
SELECT rptownercik, owner_type, count(*) AS row_count FROM owner_rows GROUP BY ALL
