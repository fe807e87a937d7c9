-- uses: owner_history_upsert
WITH signed AS (
    SELECT f.*, rptownercik, regexp_replace(document_type, '/A$', '') AS form
    FROM filing_history_upsert f JOIN owner_history_upsert USING (accession_number)
), candidates AS (
    SELECT a.accession_number, c.accession_number AS candidate
    FROM signed a
    JOIN signed c ON c.issuercik = a.issuercik AND c.form = a.form AND c.rptownercik = a.rptownercik AND c.filed_on = a.original_on
    WHERE c.filed_on < a.filed_on OR (c.filed_on = a.filed_on AND c.accession_number < a.accession_number)
)
SELECT accession_number, max(candidate) AS amended_accession, count(DISTINCT candidate) AS candidate_count
FROM filing_history_upsert LEFT JOIN candidates USING (accession_number)
WHERE document_type LIKE '%/A'
GROUP BY accession_number
