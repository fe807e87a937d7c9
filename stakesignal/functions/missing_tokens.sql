-- Raw fields that mean "no value".
SELECT unnest([
    '', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
]) AS token
