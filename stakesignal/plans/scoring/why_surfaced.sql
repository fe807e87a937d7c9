-- uses: scored
SELECT person_name, owner_type, company_name, ticker, why_surfaced FROM scored
