-- uses: measures
SELECT record.*, record.person_name || ' — ' || record.company_name AS record_label FROM measures
