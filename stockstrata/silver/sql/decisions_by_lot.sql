-- The greatest decision code and the latest decision date of each lot.
SELECT prueflos, max(ud_code) AS ud_code, max(ud_date) AS ud_date
FROM typed_decisions
GROUP BY prueflos
