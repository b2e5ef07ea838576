-- For each fact, the rows with a null surrogate key and the key sets that several rows hold.
WITH grains AS (
    SELECT
        table_name,
        date_key,
        [
            product_key, customer_key, supplier_key, location_key,
            storage_key, batch_key, currency_key, uom_key
        ] AS member_keys,
        count(*) AS holders
    FROM all_fact_rows
    GROUP BY ALL
)
SELECT
    table_name,
    coalesce(sum(holders), 0)::BIGINT AS row_count,
    coalesce(sum(holders) FILTER (list_count(member_keys) < len(dimensions)), 0)::BIGINT
        AS null_key_rows,
    count(*) FILTER (holders > 1) AS duplicate_grains,
    count(*) FILTER (holders > 1 AND list_count(member_keys) = len(dimensions))
        AS duplicate_matched_grains
FROM fact_dimensions
LEFT JOIN grains USING (table_name)
GROUP BY table_name
