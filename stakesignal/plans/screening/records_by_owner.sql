-- uses: capacity_scores
FROM capacity_scores WHERE regexp_matches(person_name, 'trust|l.p|é|^[a-m]', 'i')
