-- uses: header_rows
WITH arrivals AS (
    SELECT issuercik, accession_number, received_at,
           epoch_us(received_at) - lag(epoch_us(received_at)) OVER (PARTITION BY issuercik ORDER BY received_at) AS gap
    FROM header_rows WHERE issuercik IS NOT NULL AND accession_number IS NOT NULL
)
SELECT issuercik, min(received_at) AS burst_start, max(received_at) AS burst_end, count(DISTINCT accession_number) AS filing_count
FROM (SELECT *, sum(if(gap > 86400000000, 1, 0)) OVER (PARTITION BY issuercik ORDER BY received_at) AS burst FROM arrivals)
GROUP BY issuercik, burst
HAVING filing_count >= 3
