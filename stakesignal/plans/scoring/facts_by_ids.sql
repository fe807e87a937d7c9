-- uses: facts
WITH people AS (
    SELECT rptownercik, issuercik, person_name, owner_type, count(*) OVER (PARTITION BY rptownercik, issuercik) AS name_count
    FROM facts
    GROUP BY rptownercik, issuercik, person_name, owner_type
    QUALIFY row_number() OVER (PARTITION BY rptownercik, issuercik ORDER BY count(*) DESC, person_name) = 1
), companies AS (
    SELECT rptownercik, issuercik, company_name
    FROM facts
    GROUP BY rptownercik, issuercik, company_name
    QUALIFY row_number() OVER (PARTITION BY rptownercik, issuercik ORDER BY count(*) DESC, company_name) = 1
)
SELECT struct_pack(p.rptownercik, p.issuercik, p.person_name, p.owner_type, c.company_name, p.name_count) AS record, f.*
FROM facts f JOIN people p USING (rptownercik, issuercik) JOIN companies c USING (rptownercik, issuercik)
