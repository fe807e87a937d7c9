-- uses: scored
SELECT person_name, owner_type, company_name, ticker, COLUMNS('_pct$') FROM scored
