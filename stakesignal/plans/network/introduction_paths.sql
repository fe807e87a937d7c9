-- uses: owner_history_upsert, keyed_prospects
WITH RECURSIVE people AS (
    SELECT DISTINCT rptownercik, issuercik FROM owner_history_upsert WHERE owner_type = 'Individual'
), colleagues AS MATERIALIZED (
    SELECT DISTINCT a.rptownercik AS here, b.rptownercik AS there FROM people a JOIN people b USING (issuercik)
), reached(rptownercik, hops, nearest_contact) USING KEY (rptownercik) AS (
    SELECT DISTINCT rptownercik, 0::BIGINT, rptownercik
    FROM owner_history_upsert JOIN name_keys ON spelling = person_name JOIN keyed_prospects USING (name_key)
    WHERE is_contact
    UNION ALL
    SELECT there, min(hops) + 1, min(nearest_contact)
    FROM reached JOIN colleagues ON here = rptownercik
    WHERE there NOT IN (SELECT rptownercik FROM recurring.reached)
    GROUP BY there
)
FROM (SELECT DISTINCT rptownercik FROM owner_history_upsert) LEFT JOIN reached USING (rptownercik)
