-- uses: capacity_scores
FROM capacity_scores
