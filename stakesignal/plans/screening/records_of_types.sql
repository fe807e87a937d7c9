-- uses: capacity_scores
FROM capacity_scores WHERE owner_type = 'Individual' OR 'Individual' NOT IN (SELECT owner_type FROM capacity_scores)
