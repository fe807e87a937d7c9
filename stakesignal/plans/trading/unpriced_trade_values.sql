-- uses: day_prices
SELECT nonderiv_trans_sk, t.issuercik, transaction_type, trade_date, shares, price_date, market_price,
       shares * market_price AS estimated_value
FROM current_lines t
LEFT JOIN day_prices p ON p.issuercik = t.issuercik AND price_date BETWEEN trade_date - 90 AND trade_date
WHERE transaction_type IN ('Gift', 'Grant/Award') AND shares > 0 AND coalesce(price, 0) = 0
QUALIFY row_number() OVER (PARTITION BY nonderiv_trans_sk ORDER BY price_date DESC) = 1
