-- uses: amendment_links
WITH RECURSIVE family AS (
    SELECT accession_number, accession_number AS root_accession, 0::BIGINT AS depth
    FROM filing_history_upsert LEFT JOIN amendment_links USING (accession_number)
    WHERE amended_accession IS NULL
    UNION ALL
    SELECT l.accession_number, root_accession, depth + 1
    FROM amendment_links l JOIN family ON family.accession_number = l.amended_accession
)
SELECT family.*, count(*) OVER (PARTITION BY root_accession) AS family_size,
       row_number() OVER (PARTITION BY root_accession ORDER BY filed_on DESC, accession_number DESC) = 1 AS is_current
FROM family JOIN filing_history_upsert USING (accession_number)
