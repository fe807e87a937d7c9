-- uses: owner_history_upsert, name_keys
SELECT DISTINCT rptownercik, zip5 || name_key AS shared FROM owner_history_upsert LEFT JOIN name_keys ON spelling = person_name
