-- uses: measures
SELECT record.*, shown[1] AS total_text, shown[2] AS open_market_text, shown[3] AS largest_text,
       shown[4] AS grant_text, shown[5] AS option_text, shown[6] AS gift_text
FROM (
    SELECT record,
           list_transform(
               [total_reported_transaction_value, open_market_transaction_value, max_transaction_value,
                grant_award_value, option_exercise_value, gift_value],
               lambda dollars: if(dollars < 0, '$-', '$') || format('{:,}', round_even(abs(dollars), 0)::HUGEINT)) AS shown
    FROM measures
)
