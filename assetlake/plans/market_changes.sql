-- One-day changes as unrounded fractions for rows on the table's greatest date; the
-- previous row is found over each asset's full history before the date filter.
WITH ordered AS (
    SELECT token_id, date, volume, fully_diluted_valuation, circulating_supply,
           lag(volume) OVER w AS prev_volume,
           lag(fully_diluted_valuation) OVER w AS prev_fdv,
           lag(circulating_supply) OVER w AS prev_supply
    FROM price_daily
    WINDOW w AS (PARTITION BY token_id ORDER BY date ASC NULLS LAST, volume ASC NULLS LAST,
                 fully_diluted_valuation ASC NULLS LAST, circulating_supply ASC NULLS LAST)
)
SELECT token_id,
       CASE WHEN prev_volume > 0 THEN (volume - prev_volume) / prev_volume END AS volume_24h_pct_change,
       CASE WHEN prev_fdv > 0 THEN (fully_diluted_valuation - prev_fdv) / prev_fdv END AS fdv_24h_pct_change,
       CASE WHEN prev_supply > 0 THEN (circulating_supply - prev_supply) / prev_supply END AS circulating_supply_24h_pct_change
FROM ordered
WHERE date = (SELECT max(date) FROM price_daily)
