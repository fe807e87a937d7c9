-- Every record under every valid screen that it passes.
-- uses: checked_screens, full_ranking, records_of_types
WITH valid AS MATERIALIZED (
    SELECT * REPLACE (coalesce(owner_types, (SELECT list(DISTINCT owner_type) FROM records_of_types)) AS owner_types)
    FROM checked_screens WHERE is_valid
)
SELECT screen_id, r.*
FROM valid, full_ranking r
WHERE list_contains(owner_types, owner_type)
  AND (tiers IS NULL OR list_contains(tiers, capacity_tier))
  AND capacity_signal_score >= coalesce(min_score, 50)
  AND CASE WHEN search_name <> '' THEN regexp_matches(person_name, search_name, 'i') ELSE true END
  AND CASE WHEN search_company <> '' THEN regexp_matches(company_name, search_company, 'i') ELSE true END
  AND CASE WHEN search_ticker <> '' THEN regexp_matches(ticker, search_ticker, 'i') ELSE true END
