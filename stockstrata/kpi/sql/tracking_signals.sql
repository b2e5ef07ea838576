-- The summed error of each product and customer over twelve months, in mean absolute errors.
SELECT
    matnr,
    customer_id,
    count(*) AS month_count,
    sum(consensus - actual) AS summed_error,
    sum(abs(consensus - actual)) AS absolute_error,
    summed_error / nullif(absolute_error / month_count, 0) AS tracking_signal,
    CASE
        WHEN abs(summed_error) * month_count > 4 * absolute_error
        THEN if(summed_error > 0, 'over', 'under')
    END AS bias
FROM demand_cells
WHERE year(period_date) = 2025
GROUP BY 1, 2
