-- uses: screen_matches
SELECT screen_id, if(is_valid, 'ok', 'bad_pattern') AS status,
       if(is_valid, count(person_name), NULL) AS record_count,
       if(is_valid, count(DISTINCT person_name), NULL) AS owner_count,
       if(is_valid, count(DISTINCT company_name), NULL) AS company_count,
       max(capacity_signal_score) AS top_score
FROM checked_screens LEFT JOIN screen_matches USING (screen_id)
GROUP BY screen_id, is_valid
