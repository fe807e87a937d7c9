-- uses: facts_by_person as grouped_facts, scored
WITH companies AS (
    SELECT person_name, count(*) AS company_count, first(company_name ORDER BY stake DESC, company_name) AS main_company
    FROM (SELECT person_name, company_name, sum(amount) AS stake FROM facts GROUP BY ALL)
    GROUP BY person_name
)
SELECT person_name, owner_type, COLUMNS('_value$'), transaction_count, filing_count, role_score,
       company_count, main_company, capacity_signal_score, capacity_tier
FROM scored JOIN companies USING (person_name)
