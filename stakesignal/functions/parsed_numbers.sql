-- Every number text of the transactions that is a finite number.
SELECT spelling, try_cast(trim(spelling, e' \t\n\r\f' || chr(11)) AS DOUBLE) AS number
FROM (SELECT DISTINCT unnest([trans_shares, trans_pricepershare, shrs_ownd_folwng_trans]) AS spelling FROM nonderiv_trans)
WHERE regexp_full_match(spelling, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*') AND isfinite(number)
