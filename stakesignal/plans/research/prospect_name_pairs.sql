-- Every prospect's name key with every owner's name key in the same state.
-- uses: keyed_prospects, owner_history_upsert
SELECT prospect_id, rptownercik, p.name_key AS text_a, o.name_key AS text_b
FROM keyed_prospects p
JOIN (SELECT DISTINCT rptownercik, owner_state, name_key FROM owner_history_upsert JOIN name_keys ON spelling = person_name) o
    ON owner_state = listed_state
