-- The standard prices of the ledger against those of the price history, counted by outcome.
SELECT
    bwkey AS valuation_area,
    lfgja AS fiscal_year,
    count(*) FILTER (gap = 0) AS agreeing,
    count(*) FILTER (gap <> 0) AS differing,
    count(*) FILTER (in_ledger AND in_history AND gap IS NULL) AS unpriced,
    count(*) FILTER (in_history IS NULL) AS only_in_ledger,
    count(*) FILTER (in_ledger IS NULL) AS only_in_history
FROM (
    SELECT
        matnr, bwkey, lfgja, lfmon, in_ledger, in_history,
        l.stprs::DECIMAL(19,4) * nullif(h.peinh, 0) - h.stprs::DECIMAL(19,4) * nullif(l.peinh, 0)
            AS gap
    FROM (SELECT *, bdatj AS lfgja, poper AS lfmon, true AS in_ledger FROM current_ledger_prices) l
    FULL JOIN (SELECT *, true AS in_history FROM current_price_history) h
        USING (matnr, bwkey, lfgja, lfmon)
)
WHERE matnr IS NOT NULL AND bwkey IS NOT NULL AND lfgja IS NOT NULL AND lfmon IS NOT NULL
GROUP BY 1, 2
