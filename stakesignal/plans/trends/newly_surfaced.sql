-- uses: quarterly_scores
WITH debuts AS (
    FROM quarterly_scores
    WHERE owner_type = 'Individual' AND person_name <> 'Nan' AND capacity_signal_score >= 50
    QUALIFY row_number() OVER (PARTITION BY person_name ORDER BY archive_quarter, capacity_signal_score DESC, company_name, ticker) = 1
)
SELECT person_name, archive_quarter,
       row_number() OVER (PARTITION BY archive_quarter ORDER BY capacity_signal_score DESC, person_name) AS list_position,
       company_name, ticker, capacity_signal_score, why_surfaced,
       EXISTS (FROM quarterly_scores q WHERE q.person_name = d.person_name AND q.archive_quarter < d.archive_quarter) AS seen_before
FROM debuts d
