-- uses: scored
SELECT company_name, ticker,
       row_number() OVER (PARTITION BY company_name, ticker ORDER BY capacity_signal_score DESC, person_name) AS list_position,
       person_name, capacity_signal_score, capacity_tier, count(*) OVER company AS individual_count,
       sum(round(capacity_signal_score * 10)) OVER company / (10 * individual_count) AS company_mean_score
FROM scored
WHERE owner_type = 'Individual' AND person_name <> 'Nan' AND company_name <> 'Nan'
WINDOW company AS (PARTITION BY company_name, ticker)
QUALIFY list_position <= 3
