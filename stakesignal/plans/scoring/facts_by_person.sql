-- uses: facts
SELECT struct_pack(person_name, owner_type) AS record, * FROM facts
