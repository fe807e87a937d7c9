-- uses: owner_history_upsert
WITH days AS (
    SELECT rptownercik, issuercik, filed_on, max(role_score) AS role_score
    FROM owner_history_upsert WHERE issuercik IS NOT NULL AND filed_on IS NOT NULL GROUP BY ALL
)
SELECT rptownercik, issuercik, filed_on AS changed_on, lag(filed_on) OVER by_day AS previous_filed_on,
       lag(role_score) OVER by_day AS previous_role_score, role_score,
       if(role_score > previous_role_score, 'up', 'down') AS direction
FROM days
WINDOW by_day AS (PARTITION BY rptownercik, issuercik ORDER BY filed_on)
QUALIFY role_score <> previous_role_score
