-- uses: records_in_tiers, records_by_owner, records_by_company, records_by_ticker
FROM records_in_tiers WHERE capacity_signal_score >= 55
INTERSECT FROM records_by_owner
INTERSECT FROM records_by_company
INTERSECT FROM records_by_ticker
