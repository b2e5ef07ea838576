-- Both sides of every relationship between a dimension and a fact.
WITH holders AS (
    SELECT dimension_name[5:] AS dimension, member_key, count(*) AS members
    FROM all_members
    GROUP BY ALL
),
one_side AS (
    SELECT dimension, sum(members)::BIGINT AS member_count, count(*) FILTER (members > 1) AS shared
    FROM holders
    GROUP BY dimension
)
SELECT
    table_name AS fact_name,
    'dim_' || dimension AS dimension_name,
    member_count,
    shared AS duplicate_keys,
    count(member_key) AS linked_rows,
    count(codes) - count(member_key) AS null_rows,
    count(DISTINCT member_key) AS used_members,
    count(member_key) FILTER (members IS NULL) AS dangling_rows
FROM (SELECT table_name, unnest(dimensions) AS dimension FROM fact_dimensions)
JOIN one_side USING (dimension)
LEFT JOIN fact_references USING (table_name, dimension)
LEFT JOIN holders USING (dimension, member_key)
GROUP BY table_name, dimension, member_count, shared
