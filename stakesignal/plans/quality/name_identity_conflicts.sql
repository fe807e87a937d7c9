-- uses: owner_history_upsert
SELECT issuercik, rptownercik, person_name, count(*) AS filing_count,
       count(*) OVER (PARTITION BY issuercik, person_name) AS ids_for_name,
       count(*) OVER (PARTITION BY issuercik, rptownercik) AS names_for_id
FROM owner_history_upsert
WHERE issuercik IS NOT NULL AND person_name <> 'Nan'
GROUP BY issuercik, rptownercik, person_name
QUALIFY ids_for_name > 1 OR names_for_id > 1
