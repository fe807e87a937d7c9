-- uses: score_components
SELECT person_name, owner_type, company_name, ticker, unrounded_score, capacity_signal_score
FROM score_components JOIN scored USING (person_name, owner_type, company_name, ticker)
