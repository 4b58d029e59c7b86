-- Every published line with the hash of its 32 text fields.
SELECT
    md5(array_to_string(
        [coalesce(nullif(field, ''), '<nulo>') FOR field IN [*COLUMNS(* EXCLUDE (file_year, loaded_at))]], chr(31)
    )) AS entry_hash,
    *
FROM ledger_raw
