-- The key of every name that has one: its words of two or more letters, lower-cased and sorted.
-- uses: titled_names
SELECT spelling, array_to_string(list_sort(regexp_extract_all(lower(spelling), '\p{L}{2,}')), ' ') AS name_key
FROM (
    SELECT full_name AS spelling FROM prospects
    UNION SELECT rptownername FROM reporting_owners
    UNION SELECT titled FROM titled_names
)
WHERE spelling NOT IN (FROM missing_tokens) AND name_key NOT IN ('', 'nan', 'none')
