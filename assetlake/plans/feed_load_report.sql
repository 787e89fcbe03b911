-- Per feed: rows, rows missing a key part, repeated complete keys, identical repeats, time coverage.
SELECT 'tokens' AS "table", count(*) AS rows,
       count(*) FILTER (WHERE id IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT id FROM tokens WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tokens)) AS identical_repeats,
       min(CAST(NULL AS TIMESTAMP)) AS first_time, max(CAST(NULL AS TIMESTAMP)) AS last_time
FROM tokens
UNION ALL
SELECT 'app_config' AS "table", count(*) AS rows,
       count(*) FILTER (WHERE key IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT key FROM app_config WHERE key IS NOT NULL GROUP BY key HAVING count(*) > 1)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_config)) AS identical_repeats,
       min(CAST(NULL AS TIMESTAMP)) AS first_time, max(CAST(NULL AS TIMESTAMP)) AS last_time
FROM app_config
UNION ALL
SELECT 'live_price' AS "table", count(*) AS rows,
       count(*) FILTER (WHERE token_id IS NULL OR last_updated IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT token_id, last_updated FROM live_price WHERE token_id IS NOT NULL AND last_updated IS NOT NULL GROUP BY token_id, last_updated HAVING count(*) > 1)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM live_price)) AS identical_repeats,
       min(CAST(last_updated AS TIMESTAMP)) AS first_time, max(CAST(last_updated AS TIMESTAMP)) AS last_time
FROM live_price
UNION ALL
SELECT 'ohlcv_daily' AS "table", count(*) AS rows,
       count(*) FILTER (WHERE token_id IS NULL OR date IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT token_id, date FROM ohlcv_daily WHERE token_id IS NOT NULL AND date IS NOT NULL GROUP BY token_id, date HAVING count(*) > 1)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ohlcv_daily)) AS identical_repeats,
       min(CAST(date AS TIMESTAMP)) AS first_time, max(CAST(date AS TIMESTAMP)) AS last_time
FROM ohlcv_daily
UNION ALL
SELECT 'price_daily' AS "table", count(*) AS rows,
       count(*) FILTER (WHERE token_id IS NULL OR date IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT token_id, date FROM price_daily WHERE token_id IS NOT NULL AND date IS NOT NULL GROUP BY token_id, date HAVING count(*) > 1)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM price_daily)) AS identical_repeats,
       min(CAST(date AS TIMESTAMP)) AS first_time, max(CAST(date AS TIMESTAMP)) AS last_time
FROM price_daily
UNION ALL
SELECT 'trader_grades' AS "table", count(*) AS rows,
       count(*) FILTER (WHERE token_id IS NULL OR date IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT token_id, date FROM trader_grades WHERE token_id IS NOT NULL AND date IS NOT NULL GROUP BY token_id, date HAVING count(*) > 1)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trader_grades)) AS identical_repeats,
       min(CAST(date AS TIMESTAMP)) AS first_time, max(CAST(date AS TIMESTAMP)) AS last_time
FROM trader_grades
UNION ALL
SELECT 'signals_daily' AS "table", count(*) AS rows,
       count(*) FILTER (WHERE token_id IS NULL OR date IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT token_id, date FROM signals_daily WHERE token_id IS NOT NULL AND date IS NOT NULL GROUP BY token_id, date HAVING count(*) > 1)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM signals_daily)) AS identical_repeats,
       min(CAST(date AS TIMESTAMP)) AS first_time, max(CAST(date AS TIMESTAMP)) AS last_time
FROM signals_daily
UNION ALL
SELECT 'forecasts' AS "table", count(*) AS rows,
       count(*) FILTER (WHERE token_id IS NULL OR date IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT token_id, date FROM forecasts WHERE token_id IS NOT NULL AND date IS NOT NULL GROUP BY token_id, date HAVING count(*) > 1)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM forecasts)) AS identical_repeats,
       min(CAST(date AS TIMESTAMP)) AS first_time, max(CAST(date AS TIMESTAMP)) AS last_time
FROM forecasts
UNION ALL
SELECT 'ohlcv_hourly' AS "table", count(*) AS rows,
       count(*) FILTER (WHERE token_id IS NULL OR timestamp IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT token_id, timestamp FROM ohlcv_hourly WHERE token_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY token_id, timestamp HAVING count(*) > 1)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ohlcv_hourly)) AS identical_repeats,
       min(CAST(timestamp AS TIMESTAMP)) AS first_time, max(CAST(timestamp AS TIMESTAMP)) AS last_time
FROM ohlcv_hourly
UNION ALL
SELECT 'price_hourly' AS "table", count(*) AS rows,
       count(*) FILTER (WHERE token_id IS NULL OR timestamp IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT token_id, timestamp FROM price_hourly WHERE token_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY token_id, timestamp HAVING count(*) > 1)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM price_hourly)) AS identical_repeats,
       min(CAST(timestamp AS TIMESTAMP)) AS first_time, max(CAST(timestamp AS TIMESTAMP)) AS last_time
FROM price_hourly
UNION ALL
SELECT 'chart_grades_hourly' AS "table", count(*) AS rows,
       count(*) FILTER (WHERE token_id IS NULL OR timestamp IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT token_id, timestamp FROM chart_grades_hourly WHERE token_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY token_id, timestamp HAVING count(*) > 1)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chart_grades_hourly)) AS identical_repeats,
       min(CAST(timestamp AS TIMESTAMP)) AS first_time, max(CAST(timestamp AS TIMESTAMP)) AS last_time
FROM chart_grades_hourly
UNION ALL
SELECT 'signals_hourly' AS "table", count(*) AS rows,
       count(*) FILTER (WHERE token_id IS NULL OR timestamp IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT token_id, timestamp FROM signals_hourly WHERE token_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY token_id, timestamp HAVING count(*) > 1)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM signals_hourly)) AS identical_repeats,
       min(CAST(timestamp AS TIMESTAMP)) AS first_time, max(CAST(timestamp AS TIMESTAMP)) AS last_time
FROM signals_hourly
