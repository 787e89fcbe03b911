WITH members AS (
    SELECT DISTINCT token_categories.category_id AS category_id, token_id FROM latest_feeds
    WHERE token_categories.category_id IN (SELECT id FROM categories)
), days AS (
    SELECT token_id, date, max(price) FILTER (price > 0) AS price, max(market_cap) FILTER (market_cap > 0) AS market_cap,
           max(volume) FILTER (volume > 0) AS volume,
           max(fully_diluted_valuation) FILTER (fully_diluted_valuation > 0) AS fdv
    FROM price_daily GROUP BY ALL
), whole AS (SELECT date, sum(market_cap) AS total FROM days GROUP BY date
), moved AS (
    SELECT d.*, d.price / b.price - 1 AS r, CASE WHEN d.price / b.price IS NOT NULL THEN b.market_cap END AS weight
    FROM days d LEFT JOIN days b ON b.token_id = d.token_id AND b.date = d.date - 1
)
SELECT category_id, date, count(market_cap) AS assets, sum(market_cap) AS market_cap,
       sum(market_cap) / any_value(total) AS market_share, sum(volume) AS volume, median(fdv) AS fdv_median,
       sum(r * weight) / sum(weight) AS return_24h
FROM members JOIN moved USING (token_id) JOIN whole USING (date)
GROUP BY ALL HAVING count(market_cap) > 0
