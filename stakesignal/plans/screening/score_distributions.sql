-- uses: owner_type_distribution, tier_distribution
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY record_count DESC, label) AS list_position
FROM (
    SELECT 'owner_type', * FROM owner_type_distribution UNION ALL SELECT 'capacity_tier', * FROM tier_distribution
) AS counts(dimension, label, record_count)
