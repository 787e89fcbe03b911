WITH today AS (SELECT max(date) AS today FROM ohlcv_daily
), prices AS (
    SELECT token_id, date, max(close) AS price FROM ohlcv_daily, today WHERE close > 0 AND date < today GROUP BY ALL
), steps AS (
    SELECT *, price / lag(price) OVER own - 1 AS r, price / max(price) OVER own - 1 AS drawdown
    FROM prices WINDOW own AS (PARTITION BY token_id ORDER BY date)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY token_id ORDER BY r NULLS LAST) AS low,
           row_number() OVER (PARTITION BY token_id ORDER BY r DESC NULLS LAST) AS high,
           ceil(count(r) OVER (PARTITION BY token_id) / 20.0) AS k,
           avg(r) OVER (PARTITION BY token_id) AS mean
    FROM steps
), totals AS (
    SELECT token_id, count(r) AS n, avg(r) AS m, stddev_samp(r) AS s, sqrt(sum(least(r, 0) ** 2) / count(r)) AS d,
           avg((r - mean) ** 2) AS m2, avg((r - mean) ** 3) AS m3, avg((r - mean) ** 4) AS m4,
           arg_max(price, date) / arg_min(price, date) AS growth, max(date) - min(date) AS days,
           min(drawdown) AS max_drawdown, sum(greatest(r, 0)) AS gains, sum(least(r, 0)) AS losses,
           max(r) FILTER (low = k) AS lowest, max(r) FILTER (high = k) AS highest, avg(r) FILTER (low <= k) AS tail
    FROM ranked GROUP BY token_id HAVING count(r) >= 30
)
SELECT token_id, growth - 1 AS cumulative_return, max_drawdown, growth ** (365 / days) - 1 AS cagr,
       sqrt(365) * m / nullif(s, 0) AS sharpe, sqrt(365) * m / nullif(d, 0) AS sortino, sqrt(365) * s AS volatility,
       m3 / nullif(m2, 0) ** 1.5 AS skew, m4 / nullif(m2, 0) ** 2 - 3 AS kurtosis, lowest AS daily_value_at_risk,
       tail AS expected_shortfall_cvar, abs(gains / nullif(losses, 0)) AS profit_factor,
       abs(highest / nullif(lowest, 0)) AS tail_ratio, m AS daily_return_avg, s AS daily_return_std
FROM totals
