-- Ten largest active non-stablecoin assets by live market cap, with today's trader grade.
WITH identity AS (
    SELECT t.id AS token_id, t.name AS token_name, upper(t.symbol) AS token_symbol, t.cg_id,
           c.value || t.cg_id AS token_url, t.is_stablecoin
    FROM tokens t JOIN app_config c ON c.key = 'APP_URL'
    WHERE t.status = 'ACTIVE'
), front AS (
    SELECT DISTINCT l.*
    FROM live_price l
    JOIN (SELECT token_id, max(last_updated) AS newest
          FROM live_price WHERE last_updated IS NOT NULL GROUP BY token_id) n
      ON l.token_id = n.token_id AND l.last_updated = n.newest
), market AS (
    SELECT token_id, NULLIF(market_cap, 0) AS market_cap, current_price FROM front
), ordered AS (
    SELECT token_id, date, trader_grade,
           lag(trader_grade, 1, 0) OVER (PARTITION BY token_id
                                         ORDER BY date ASC NULLS LAST, trader_grade ASC NULLS LAST) AS prev
    FROM trader_grades
), rounded AS (
    SELECT token_id, prev,
           CAST(round(CAST(CAST(trader_grade AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS grade
    FROM ordered
    WHERE date = (SELECT max(date) FROM trader_grades)
), grade_change AS (
    SELECT token_id, grade AS trader_grade,
           CASE WHEN prev > 0
                THEN CAST(round(CAST(CAST((grade - prev) / prev * 100 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE)
           END AS trader_grade_24h_pct_change
    FROM rounded
)
SELECT i.token_id, i.token_name, i.token_symbol, i.cg_id, i.token_url, m.market_cap, m.current_price,
       g.trader_grade, g.trader_grade_24h_pct_change
FROM identity i
LEFT JOIN grade_change g ON g.token_id = i.token_id
LEFT JOIN market m ON m.token_id = i.token_id
WHERE i.is_stablecoin = false
ORDER BY m.market_cap DESC NULLS LAST, i.token_id ASC NULLS LAST, g.trader_grade ASC NULLS LAST
LIMIT 10
