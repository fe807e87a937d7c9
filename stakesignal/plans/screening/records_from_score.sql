-- uses: capacity_scores
FROM capacity_scores WHERE capacity_signal_score >= 50
