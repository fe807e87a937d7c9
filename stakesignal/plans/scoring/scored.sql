-- The scored table of each population.
-- uses: measures
WITH ranked AS (
    SELECT population, record.*, * EXCLUDE (population, record, exact_total, exact_market),
           (rank() OVER total + count(*) OVER total) / 2 / count(*) OVER everyone * 100 AS reported_value_pct,
           (rank() OVER market + count(*) OVER market) / 2 / count(*) OVER everyone * 100 AS open_market_value_pct,
           (rank() OVER largest + count(*) OVER largest) / 2 / count(*) OVER everyone * 100 AS max_transaction_pct,
           (rank() OVER filings + count(*) OVER filings) / 2 / count(*) OVER everyone * 100 AS activity_pct,
           (rank() OVER roles + count(*) OVER roles) / 2 / count(*) OVER everyone * 100 AS role_pct,
           if(record.owner_type = 'Entity', -5, 0)::BIGINT AS owner_type_adjustment
    FROM measures
    WINDOW everyone AS (PARTITION BY population),
           total AS (PARTITION BY population ORDER BY exact_total),
           market AS (PARTITION BY population ORDER BY exact_market),
           largest AS (PARTITION BY population ORDER BY max_transaction_value),
           filings AS (PARTITION BY population ORDER BY filing_count),
           roles AS (PARTITION BY population ORDER BY role_score)
)
SELECT *,
       round_even(10 * least(100, greatest(0,
           0.35e0 * reported_value_pct + 0.25e0 * open_market_value_pct + 0.15e0 * max_transaction_pct
           + 0.10e0 * activity_pct + 0.15e0 * role_pct + owner_type_adjustment)), 0) / 10 AS capacity_signal_score,
       CASE WHEN capacity_signal_score >= 85 THEN 'Tier 1: Very Strong Public Equity Signal'
            WHEN capacity_signal_score >= 70 THEN 'Tier 2: Strong Public Equity Signal'
            WHEN capacity_signal_score >= 50 THEN 'Tier 3: Moderate Public Equity Signal'
            ELSE 'Tier 4: Limited Public Equity Signal' END AS capacity_tier,
       'Surfaced because of ' || coalesce(nullif(concat_ws(', ',
           CASE WHEN owner_type = 'Entity' THEN 'reported owner appears to be an entity rather than an individual' END,
           CASE WHEN total_reported_transaction_value >= 1e6 THEN 'high total reported transaction value'
                WHEN total_reported_transaction_value >= 1e5 THEN 'meaningful reported transaction value' END,
           CASE WHEN max_transaction_value >= 5e5 THEN 'large single reported transaction' END,
           CASE WHEN open_market_transaction_value >= 1e5 THEN 'meaningful open-market purchase/sale activity' END,
           CASE WHEN role_score >= 30 THEN 'officer/director/major-owner relationship' END,
           CASE WHEN filing_count >= 3 THEN 'multiple SEC filings' END
       ), ''), 'appears in SEC insider data with limited visible transaction signal') || '.' AS why_surfaced
FROM ranked
