-- uses: quarterly_scores
WITH steps AS (
    SELECT *, quarter_number - row_number() OVER (PARTITION BY person_name, company_name, ticker ORDER BY quarter_number) AS run
    FROM quarterly_scores JOIN quarters USING (archive_quarter)
)
SELECT archive_quarter, person_name, owner_type, company_name, ticker, capacity_signal_score,
       lag(capacity_signal_score) OVER unbroken AS previous_score,
       round(capacity_signal_score - previous_score, 1) AS score_change,
       max(capacity_signal_score) OVER ever AS best_score_so_far,
       (sum(total_reported_transaction_value::VARCHAR::DECIMAL(38, 6)) OVER ever)::VARCHAR::DOUBLE AS value_so_far,
       row_number() OVER unbroken AS streak
FROM steps
WINDOW ever AS (PARTITION BY person_name, company_name, ticker ORDER BY quarter_number),
       unbroken AS (PARTITION BY person_name, company_name, ticker, run ORDER BY quarter_number)
