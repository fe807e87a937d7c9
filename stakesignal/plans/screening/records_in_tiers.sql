-- uses: capacity_scores
FROM capacity_scores WHERE capacity_tier[:6] IN ('Tier 2', 'Tier 3')
