-- uses: owner_rows, keyed_prospects
SELECT prospect_id, accession_number, list_name, min(received_at) AS first_received_at,
       bool_or(coalesce(owner_state = listed_state, false)) AS same_state
FROM owner_rows JOIN name_keys ON spelling = raw.rptownername JOIN keyed_prospects USING (name_key)
WHERE accession_number IS NOT NULL
GROUP BY ALL
