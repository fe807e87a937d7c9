-- Every owner and issuer name that isn't missing, in title case.
-- uses: missing_tokens
SELECT spelling,
       array_to_string(list_transform(
           regexp_extract_all(spelling, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
           lambda run: upper(run[1]) || lower(run[2:])), '') AS titled
FROM (SELECT rptownername AS spelling FROM reporting_owners UNION SELECT issuername FROM submissions)
WHERE spelling NOT IN (FROM missing_tokens)
