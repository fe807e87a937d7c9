-- uses: scored
WITH scenarios(scenario, w) AS (
    VALUES ('standard', [0.35e0, 0.25e0, 0.15e0, 0.10e0, 0.15e0]), ('equal', [0.2e0, 0.2e0, 0.2e0, 0.2e0, 0.2e0]),
           ('value_heavy', [0.5e0, 0.2e0, 0.2e0, 0.05e0, 0.05e0]), ('role_heavy', [0.25e0, 0.15e0, 0.1e0, 0.1e0, 0.4e0])
), rescored AS (
    SELECT *,
           round_even(10 * least(100, greatest(0,
               w[1] * reported_value_pct + w[2] * open_market_value_pct + w[3] * max_transaction_pct
               + w[4] * activity_pct + w[5] * role_pct + owner_type_adjustment)), 0) / 10 AS score,
           CASE WHEN score >= 85 THEN 'Tier 1: Very Strong Public Equity Signal'
                WHEN score >= 70 THEN 'Tier 2: Strong Public Equity Signal'
                WHEN score >= 50 THEN 'Tier 3: Moderate Public Equity Signal'
                ELSE 'Tier 4: Limited Public Equity Signal' END AS tier,
           rank() OVER (PARTITION BY scenario ORDER BY capacity_signal_score DESC) AS standard_rank
    FROM scored, scenarios
)
SELECT scenario, person_name, owner_type, company_name, ticker, score AS capacity_signal_score, tier AS capacity_tier,
       rank() OVER (PARTITION BY scenario ORDER BY score DESC) AS score_rank,
       standard_rank - score_rank AS rank_gain, tier <> rescored.capacity_tier AS tier_changed
FROM rescored
