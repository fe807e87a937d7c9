-- uses: capacity_scores
SELECT row_number() OVER (ORDER BY capacity_signal_score DESC, person_name, owner_type, company_name, ticker) AS list_position, *
FROM capacity_scores
