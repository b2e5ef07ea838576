-- Each material's class by its share of the year's revenue, and by its variation over all months.
WITH months AS (
    SELECT
        year(period_date) AS year,
        month(period_date) AS month,
        material AS matnr,
        sum(actual_qty) AS quantity,
        sum(actual_revenue) AS revenue
    FROM current_sales
    WHERE material IS NOT NULL AND year(period_date) BETWEEN 2015 AND 2025
    GROUP BY 1, 2, 3
),
years AS (
    SELECT
        year::INTEGER AS year,
        matnr,
        coalesce(sum(quantity), 0) AS actual_quantity,
        coalesce(sum(revenue), 0) AS actual_revenue,
        CASE
            WHEN sum(quantity) > 0
            THEN stddev_pop(coalesce(quantity, 0)) / avg(coalesce(quantity, 0))
        END AS variation
    FROM (SELECT *, unnest(range(1, 13)) AS month FROM (SELECT DISTINCT year, matnr FROM months))
    LEFT JOIN months USING (year, matnr, month)
    GROUP BY 1, 2
),
ranked AS (
    SELECT
        *,
        sum(actual_revenue) OVER (PARTITION BY year ORDER BY actual_revenue DESC) AS through,
        sum(actual_revenue) OVER (PARTITION BY year, actual_revenue) AS tied,
        sum(greatest(actual_revenue, 0)) OVER (PARTITION BY year) AS whole
    FROM years
)
SELECT
    year, matnr, actual_quantity, actual_revenue, variation,
    if(actual_revenue > 0, through / whole, NULL) AS cumulative_share,
    CASE
        WHEN actual_revenue <= 0 THEN 'C'
        WHEN (through - tied) * 100 < whole * 80 THEN 'A'
        WHEN (through - tied) * 100 < whole * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class,
    CASE
        WHEN round(variation, 9) <= 0.5 THEN 'X'
        WHEN round(variation, 9) <= 1 THEN 'Y'
        ELSE 'Z'
    END AS xyz_class
FROM ranked
