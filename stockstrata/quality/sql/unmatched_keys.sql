-- The natural keys behind the null surrogate keys of every fact.
SELECT
    table_name,
    dimension || '_key' AS key_column,
    codes[1] AS code_1,
    codes[2] AS code_2,
    count(*) AS row_count
FROM fact_references
WHERE member_key IS NULL
GROUP BY ALL
