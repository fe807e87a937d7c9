-- uses: owner_rows, filing_history_upsert
SELECT accession_number, rptownercik, issuercik, filed_on, person_name, owner_type, role_score, is_director, owner_state,
       nullif(nullif(regexp_extract(raw.rptowner_zipcode, '^[0-9]{5}'), ''), '00000') AS zip5
FROM owner_rows LEFT JOIN filing_history_upsert USING (accession_number)
WHERE accession_number IS NOT NULL AND rptownercik IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY accession_number, rptownercik
    ORDER BY received_at DESC, raw.rptownername DESC, raw.rptowner_relationship DESC, raw.rptowner_title DESC,
             raw.rptowner_txt DESC, raw.rptowner_city DESC, raw.rptowner_state DESC, raw.rptowner_zipcode DESC) = 1
