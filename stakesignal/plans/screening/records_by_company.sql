-- In the jobs' dialect, $ also matches before a final line break.
-- uses: capacity_scores
FROM capacity_scores WHERE regexp_matches(company_name, 'energy|CORP|inc\.\r?\n?$', 'i')
