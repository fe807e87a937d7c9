-- uses: facts
SELECT accession_number, person_name, company_name, ticker, count(*) AS fact_count,
       sum(amount)::VARCHAR::DOUBLE AS transaction_value
FROM facts GROUP BY ALL
