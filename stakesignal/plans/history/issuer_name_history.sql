-- uses: filing_history_upsert
WITH days AS (
    SELECT issuercik, filed_on, company_name, ticker
    FROM filing_history_upsert
    WHERE issuercik IS NOT NULL AND filed_on IS NOT NULL AND company_name <> 'Nan' AND ticker <> 'NAN'
    QUALIFY row_number() OVER (PARTITION BY issuercik, filed_on ORDER BY accession_number DESC) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY issuercik ORDER BY filed_on)
            - row_number() OVER (PARTITION BY issuercik, company_name, ticker ORDER BY filed_on) AS run
    FROM days
)
SELECT issuercik, min(filed_on) AS valid_from, lead(min(filed_on)) OVER (PARTITION BY issuercik ORDER BY min(filed_on)) AS valid_to,
       company_name, ticker, count(*) AS filing_days
FROM runs
GROUP BY issuercik, company_name, ticker, run
