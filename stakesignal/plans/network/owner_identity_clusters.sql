-- uses: address_memberships as memberships, components
SELECT rptownercik, component AS identity_id, component_size AS id_count, person_name AS canonical_name
FROM components LEFT JOIN (
    SELECT component, person_name
    FROM components JOIN owner_history_upsert USING (rptownercik)
    WHERE person_name <> 'Nan'
    GROUP BY component, person_name
    QUALIFY row_number() OVER (PARTITION BY component ORDER BY count(*) DESC, person_name) = 1
) USING (component)
