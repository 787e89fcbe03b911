WITH today AS (SELECT max(date) AS today FROM ohlcv_daily
), prices AS (
    SELECT token_id, date, max(close) AS price FROM ohlcv_daily WHERE close > 0 GROUP BY ALL
), returns AS (
    SELECT b.token_id, b.date, b.price / a.price - 1 AS r
    FROM prices a JOIN prices b ON a.token_id = b.token_id AND b.date = a.date + 1, today
    WHERE b.date < today AND b.date >= today - 90
), pairs AS (
    SELECT a.token_id, b.token_id AS other_token_id, round(corr(a.r, b.r), 6) AS correlation, count(*) AS common_days
    FROM returns a JOIN returns b ON a.date = b.date AND a.token_id <> b.token_id
    GROUP BY ALL HAVING count(*) >= 30 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
)
SELECT * FROM pairs
QUALIFY row_number() OVER (PARTITION BY token_id ORDER BY correlation DESC, other_token_id) <= 10
     OR row_number() OVER (PARTITION BY token_id ORDER BY correlation, other_token_id) <= 10
