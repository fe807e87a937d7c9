-- uses: header_rows, parsed_dates
SELECT accession_number, filed.day AS filed_on, original.day AS original_on,
       CASE WHEN raw.document_type NOT IN (FROM missing_tokens) THEN raw.document_type END AS document_type,
       issuercik, company_name, ticker,
       min(received_at) OVER (PARTITION BY accession_number) AS first_received_at, received_at AS last_received_at
FROM header_rows
LEFT JOIN parsed_dates filed ON filed.spelling = raw.filing_date
LEFT JOIN parsed_dates original ON original.spelling = raw.date_of_orig_sub
WHERE accession_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY accession_number
    ORDER BY received_at DESC, raw.filing_date DESC, raw.period_of_report DESC, raw.date_of_orig_sub DESC,
             raw.document_type DESC, issuercik DESC, raw.issuername DESC, raw.issuertradingsymbol DESC, raw.remarks DESC) = 1
