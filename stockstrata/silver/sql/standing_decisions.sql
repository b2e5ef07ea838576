-- The decision that stands for each lot, and how many different ones it has had.
SELECT *, count(*) OVER (PARTITION BY prueflos) AS decision_count
FROM (SELECT DISTINCT * FROM typed_decisions WHERE prueflos IS NOT NULL AND ud_code IS NOT NULL)
QUALIFY 1 = row_number() OVER (PARTITION BY prueflos ORDER BY ud_date DESC NULLS LAST, ud_code DESC)
