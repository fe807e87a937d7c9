-- uses: keyed_prospects, full_ranking
SELECT prospect_id, name_key, count(list_position) OVER (PARTITION BY prospect_id) AS match_count,
       person_name, owner_type, company_name, ticker, capacity_signal_score, capacity_tier
FROM keyed_prospects LEFT JOIN (FROM full_ranking JOIN name_keys ON spelling = person_name) USING (name_key)
QUALIFY row_number() OVER (PARTITION BY prospect_id ORDER BY list_position) = 1
