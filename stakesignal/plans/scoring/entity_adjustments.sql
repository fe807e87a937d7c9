-- uses: scored
SELECT person_name, owner_type, company_name, ticker, owner_type_adjustment FROM scored
