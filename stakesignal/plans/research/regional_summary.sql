-- uses: id_keyed_scores, owner_history_upsert
WITH people AS (
    SELECT rptownercik, max(capacity_signal_score) AS best FROM id_keyed_scores WHERE owner_type = 'Individual' GROUP BY ALL
), homes AS (
    SELECT rptownercik, last(owner_state ORDER BY filed_on, accession_number) AS home
    FROM owner_history_upsert WHERE owner_state IS NOT NULL AND filed_on IS NOT NULL GROUP BY ALL
)
SELECT coalesce(home, 'Unknown') AS owner_state, count(*) AS owner_count, count(*) FILTER (best >= 70) AS strong_count,
       sum(round(best * 10)) / (10 * count(*)) AS mean_best_score, max(best) AS top_score
FROM people LEFT JOIN homes USING (rptownercik) GROUP BY ALL
