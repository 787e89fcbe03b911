-- Hundred largest active non-stablecoin assets by live market cap with cleaned live figures.
WITH identity AS (
    SELECT t.id AS token_id, t.name AS token_name, upper(t.symbol) AS token_symbol, t.is_stablecoin
    FROM tokens t JOIN app_config c ON c.key = 'APP_URL'
    WHERE t.status = 'ACTIVE'
), front AS (
    SELECT DISTINCT l.*
    FROM live_price l
    JOIN (SELECT token_id, max(last_updated) AS newest
          FROM live_price WHERE last_updated IS NOT NULL GROUP BY token_id) n
      ON l.token_id = n.token_id AND l.last_updated = n.newest
), market AS (
    SELECT token_id,
           NULLIF(market_cap, 0) AS market_cap,
           CAST(round(CAST(CAST(NULLIF(market_cap_rank, 0) AS VARCHAR) AS DECIMAL(38,10)), 0) AS DECIMAL(38,0)) AS market_cap_rank,
           current_price,
           total_volume AS volume_24h,
           CASE WHEN fully_diluted_valuation = 0 AND total_supply = 0 THEN market_cap
                WHEN fully_diluted_valuation = 0 THEN current_price * total_supply
                ELSE fully_diluted_valuation END AS fully_diluted_valuation,
           CAST(round(CAST(CAST(price_change_percentage_24h AS VARCHAR) AS DECIMAL(38,5)), 3) AS DECIMAL(38,3)) AS price_pct_change_24h
    FROM front
)
SELECT i.token_id, i.token_name, i.token_symbol, m.market_cap, m.market_cap_rank, m.current_price,
       m.volume_24h, m.fully_diluted_valuation, m.price_pct_change_24h
FROM identity i
LEFT JOIN market m ON m.token_id = i.token_id
WHERE i.is_stablecoin = false
ORDER BY m.market_cap DESC NULLS LAST, i.token_id ASC NULLS LAST
LIMIT 100
