-- Every reporting_owners row as delivered (raw), and what is read from it.
-- uses: titled_names, entity_fragments
WITH named AS (
    SELECT o AS raw, rptownercik, archive_quarter, received_at,
           CASE WHEN o.accession_number NOT IN (FROM missing_tokens) THEN o.accession_number END AS accession_number,
           coalesce(titled, 'Nan') AS person_name,
           CASE WHEN rptowner_state NOT IN (FROM missing_tokens) THEN upper(rptowner_state) END AS owner_state,
           lower(concat_ws(' ',
               CASE WHEN rptowner_relationship NOT IN (FROM missing_tokens) THEN rptowner_relationship ELSE 'nan' END,
               CASE WHEN rptowner_title NOT IN (FROM missing_tokens) THEN rptowner_title ELSE 'nan' END,
               CASE WHEN rptowner_txt NOT IN (FROM missing_tokens) THEN rptowner_txt ELSE 'nan' END)) AS role_text
    FROM reporting_owners o LEFT JOIN titled_names ON spelling = rptownername
), padded AS MATERIALIZED (
    SELECT DISTINCT person_name,
           ' ' || regexp_replace(lower(person_name), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') || ' ' AS padded_name
    FROM named
), entities AS (
    SELECT person_name FROM padded JOIN entity_fragments ON contains(padded_name, fragment)
)
SELECT * EXCLUDE (role_text),
       CASE WHEN person_name IN (FROM entities) THEN 'Entity' ELSE 'Individual' END AS owner_type,
       -- The keywords of each role.
       regexp_matches(role_text, concat_ws('|',
           'ceo', 'cfo', 'chair', 'chief accounting', 'chief financial', 'chief legal',
           'chief operating', 'coo', 'executive', 'general counsel', 'officer', 'president',
           'principal accounting', 'principal financial')) AS is_officer,
       contains(role_text, 'director') AS is_director,
       regexp_matches(role_text, '10%|ten percent|ten-percent|tenpercent') AS is_large_holder,
       contains(role_text, 'other') AS is_other,
       least(40, 30 * is_officer::INT + 25 * is_director::INT + 25 * is_large_holder::INT + 10 * is_other::INT)::BIGINT
           AS role_score
FROM named
