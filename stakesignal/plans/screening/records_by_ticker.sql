-- uses: capacity_scores
FROM capacity_scores WHERE regexp_matches(ticker, '^[a-v]', 'i')
