-- uses: scored
SELECT person_name, owner_type, company_name, ticker, capacity_signal_score, capacity_tier,
       count(*) OVER (PARTITION BY owner_type, capacity_tier) AS stratum_size,
       stratum_size / least(stratum_size, 25) AS sample_weight
FROM scored
QUALIFY row_number() OVER (
    PARTITION BY owner_type, capacity_tier
    ORDER BY sha256(concat_ws('|', person_name, company_name, ticker)), person_name, company_name, ticker) <= 25
