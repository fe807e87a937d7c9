-- uses: measures
SELECT record.*, total_reported_transaction_value, open_market_transaction_value,
       grant_award_value, option_exercise_value, gift_value
FROM measures
