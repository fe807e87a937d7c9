-- uses: prospect_name_pairs as name_pairs, close_pairs
SELECT prospect_id, first(c.rptownercik ORDER BY edits, c.rptownercik) AS rptownercik, min(edits) AS edit_distance,
       count(DISTINCT c.rptownercik) AS candidate_count
FROM close_pairs c GROUP BY prospect_id
