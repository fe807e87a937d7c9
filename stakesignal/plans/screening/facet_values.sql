-- uses: score_distributions, records_of_types
SELECT dimension AS facet, label AS facet_value, row_number() OVER (PARTITION BY dimension ORDER BY label) AS list_position,
       dimension = 'capacity_tier' OR label IN (SELECT owner_type FROM records_of_types) AS selected_by_default
FROM score_distributions
