-- Cleaned live figures from each asset's newest snapshot. Rounding goes through the
-- shortest decimal text of the double, half away from zero.
WITH front AS (
    SELECT DISTINCT l.*
    FROM live_price l
    JOIN (SELECT token_id, max(last_updated) AS newest
          FROM live_price WHERE last_updated IS NOT NULL GROUP BY token_id) n
      ON l.token_id = n.token_id AND l.last_updated = n.newest
)
SELECT token_id,
       current_price,
       total_volume AS volume_24h,
       NULLIF(market_cap, 0) AS market_cap,
       CAST(round(CAST(CAST(NULLIF(market_cap_rank, 0) AS VARCHAR) AS DECIMAL(38,10)), 0) AS DECIMAL(38,0)) AS market_cap_rank,
       market_cap_change_percentage_24h AS market_cap_24h_pct_change,
       CAST(round(CAST(CAST(circulating_supply AS VARCHAR) AS DECIMAL(38,10)), 0) AS DECIMAL(38,0)) AS circulating_supply,
       CAST(round(CAST(CAST(total_supply AS VARCHAR) AS DECIMAL(38,10)), 0) AS DECIMAL(38,0)) AS total_supply,
       CAST(round(CAST(CAST(max_supply AS VARCHAR) AS DECIMAL(38,10)), 0) AS DECIMAL(38,0)) AS max_supply,
       CASE WHEN fully_diluted_valuation = 0 AND total_supply = 0 THEN market_cap
            WHEN fully_diluted_valuation = 0 THEN current_price * total_supply
            ELSE fully_diluted_valuation END AS fully_diluted_valuation,
       high_24h,
       low_24h,
       CAST(round(CAST(CAST(price_change_percentage_1h_in_currency AS VARCHAR) AS DECIMAL(38,5)), 2) AS DECIMAL(38,2)) AS price_pct_change_1h,
       CAST(round(CAST(CAST(price_change_percentage_24h AS VARCHAR) AS DECIMAL(38,5)), 3) AS DECIMAL(38,3)) AS price_pct_change_24h,
       CAST(round(CAST(CAST(price_change_percentage_7d_in_currency AS VARCHAR) AS DECIMAL(38,5)), 2) AS DECIMAL(38,2)) AS price_pct_change_7d,
       CAST(round(CAST(CAST(price_change_percentage_30d_in_currency AS VARCHAR) AS DECIMAL(38,5)), 2) AS DECIMAL(38,2)) AS price_pct_change_30d,
       CAST(round(CAST(CAST(price_change_percentage_200d_in_currency AS VARCHAR) AS DECIMAL(38,5)), 2) AS DECIMAL(38,2)) AS price_pct_change_200d,
       CAST(round(CAST(CAST(price_change_percentage_1y_in_currency AS VARCHAR) AS DECIMAL(38,5)), 2) AS DECIMAL(38,2)) AS price_pct_change_1y
FROM front
