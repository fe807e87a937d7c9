-- uses: trade_history_upsert, owner_history_upsert, day_prices
WITH balances AS (
    SELECT rptownercik, t.issuercik, trade_date, shares_after
    FROM trade_history_upsert t JOIN owner_history_upsert USING (accession_number)
    WHERE t.issuercik IS NOT NULL AND trade_date IS NOT NULL AND shares_after >= 0
    QUALIFY row_number() OVER (
        PARTITION BY rptownercik, t.issuercik, security_title, ownership_form ORDER BY trade_date DESC, nonderiv_trans_sk DESC) = 1
)
SELECT rptownercik, issuercik, count(*) AS position_count, sum(shares_after) AS shares_held,
       max(trade_date) AS last_trade_date, market_price, shares_held * market_price AS holding_value
FROM balances
LEFT JOIN (SELECT issuercik, arg_max(market_price, price_date) AS market_price FROM day_prices GROUP BY ALL) USING (issuercik)
GROUP BY rptownercik, issuercik, market_price
