WITH trends AS (
    SELECT token_id, date, max(last_signal) AS trend FROM signals_daily WHERE last_signal IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT *, lag(trend) OVER (PARTITION BY token_id ORDER BY date) IS DISTINCT FROM trend AS new FROM trends
), periods AS (
    SELECT token_id, trend, date AS valid_from, lead(date) OVER (PARTITION BY token_id ORDER BY date) AS valid_to
    FROM changes WHERE new
), prices AS (SELECT token_id, date, max(close) AS price FROM ohlcv_daily GROUP BY ALL)
SELECT p.*, a.price AS entry_price, b.price AS exit_price,
       CASE WHEN a.price <> 0 THEN b.price / a.price - 1 END AS price_return
FROM periods p
LEFT JOIN prices a ON a.token_id = p.token_id AND a.date = p.valid_from
LEFT JOIN prices b ON b.token_id = p.token_id AND b.date = p.valid_to
