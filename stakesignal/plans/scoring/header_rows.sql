-- Every submissions row as delivered (raw), and what is read from it.
-- uses: titled_names
SELECT s AS raw, issuercik, archive_quarter, received_at,
       CASE WHEN s.accession_number NOT IN (FROM missing_tokens) THEN s.accession_number END AS accession_number,
       coalesce(titled, 'Nan') AS company_name,
       CASE WHEN issuertradingsymbol NOT IN (FROM missing_tokens) THEN upper(issuertradingsymbol) ELSE 'NAN' END AS ticker
FROM submissions s LEFT JOIN titled_names ON spelling = issuername
