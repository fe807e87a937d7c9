-- uses: header_rows
SELECT raw.issuertradingsymbol, count(*) AS row_count, ticker FROM header_rows GROUP BY ALL
