-- uses: owner_types
WITH subjects AS MATERIALIZED (
    SELECT row_number() OVER () AS subject, verdict,
           ' ' || regexp_replace(lower(spelling), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') || ' ' AS padded_name
    FROM (
        SELECT person_name AS spelling, NULL::BOOLEAN AS verdict FROM owner_types
        UNION ALL
        SELECT rptownername, is_entity FROM owner_reviews WHERE is_entity IS NOT NULL AND rptownername NOT IN (FROM missing_tokens)
    )
), hits AS (
    SELECT subject, verdict, coalesce(fragment, '(none)') AS fragment, count(*) OVER (PARTITION BY subject) AS hit_count
    FROM subjects LEFT JOIN entity_fragments ON contains(padded_name, fragment)
)
SELECT trim(f.fragment) AS fragment, count(subject) FILTER (verdict IS NULL) AS name_count,
       count(subject) FILTER (verdict IS NULL AND hit_count = 1) AS sole_count,
       count(subject) FILTER (verdict) AS reviewed_entity, count(subject) FILTER (NOT verdict) AS reviewed_individual
FROM (FROM entity_fragments UNION ALL SELECT '(none)') f LEFT JOIN hits USING (fragment)
GROUP BY f.fragment
