-- uses: scored
SELECT person_name, owner_type, company_name, ticker,
       0.35e0 * reported_value_pct AS reported_value_points, 0.25e0 * open_market_value_pct AS open_market_value_points,
       0.15e0 * max_transaction_pct AS max_transaction_points, 0.10e0 * activity_pct AS activity_points,
       0.15e0 * role_pct AS role_points, owner_type_adjustment,
       reported_value_points + open_market_value_points + max_transaction_points + activity_points + role_points
           + owner_type_adjustment AS unrounded_score
FROM scored
