-- The facts under the identity by which they are rolled up: by default, the four name columns.
-- uses: facts
SELECT struct_pack(person_name, owner_type, company_name, ticker) AS record, * FROM facts
