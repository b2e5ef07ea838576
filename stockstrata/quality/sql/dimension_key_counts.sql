-- Sound dimensions have as many surrogate keys and natural keys as members.
SELECT
    dimension_name AS table_name,
    count(*) AS member_count,
    count(DISTINCT member_key) AS distinct_keys,
    count(*) AS distinct_natural_keys,
    count(*) FILTER (member_key <= 0) AS unknown_members
FROM all_members
GROUP BY dimension_name
