-- uses: current_lines
WITH filings AS (
    SELECT accession_number, issuercik, year(filed_on) * 4 + quarter(filed_on) - 1 AS filed_in
    FROM filing_history_upsert WHERE issuercik IS NOT NULL AND filed_on IS NOT NULL
), calendar AS (
    SELECT issuercik, unnest(generate_series(min(filed_in), max(filed_in))) AS filed_in FROM filings GROUP BY issuercik
), sums AS (
    SELECT calendar.issuercik, filed_in, count(DISTINCT accession_number) AS filing_count, coalesce(sum(amount), 0) AS total,
           sum(if(transaction_type = 'Open Market Purchase', amount, 0)) AS bought,
           sum(if(transaction_type = 'Open Market Sale', amount, 0)) AS sold
    FROM calendar LEFT JOIN filings USING (issuercik, filed_in) LEFT JOIN current_lines USING (accession_number)
    GROUP BY ALL
)
SELECT issuercik, (filed_in // 4) || 'q' || (filed_in % 4 + 1) AS filed_quarter, filing_count,
       total::VARCHAR::DOUBLE AS total_value, bought::VARCHAR::DOUBLE AS purchase_value, sold::VARCHAR::DOUBLE AS sale_value,
       lag(total_value) OVER so_far AS previous_total_value,
       (sum(bought - sold) OVER so_far)::VARCHAR::DOUBLE AS net_purchases_so_far
FROM sums
WINDOW so_far AS (PARTITION BY issuercik ORDER BY filed_in)
