-- uses: header_rows, owner_rows, line_rows
WITH parts AS (
    SELECT accession_number, 1 AS header FROM header_rows
    UNION ALL BY NAME SELECT accession_number, 1 AS signer, rptownercik FROM owner_rows
    UNION ALL BY NAME SELECT accession_number, nonderiv_trans_sk FROM line_rows
)
SELECT coalesce(parts.accession_number, '(missing)') AS accession_number,
       count(header) AS submission_rows, count(signer) AS owner_rows, count(nonderiv_trans_sk) AS trans_rows,
       count(signer) * greatest(submission_rows, 1) * greatest(trans_rows, 1) AS fact_rows,
       submission_rows = 0 AS no_submission, count(signer) = 0 AS no_owner, submission_rows > 1 AS repeated_submission,
       count(rptownercik) > count(DISTINCT rptownercik) AS repeated_owner,
       trans_rows > count(DISTINCT nonderiv_trans_sk) AS repeated_line
FROM parts
GROUP BY 1
HAVING no_submission OR no_owner OR repeated_submission OR repeated_owner OR repeated_line
