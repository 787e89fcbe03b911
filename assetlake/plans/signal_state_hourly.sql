-- Current hourly signal state for assets that have a last non-zero hourly signal.
WITH latest AS (
    SELECT token_id, signal, position,
           CAST(round(CAST(CAST(strategy_cum_roi AS VARCHAR) AS DECIMAL(38,18)), 4) AS DOUBLE) AS strategy_r4,
           CAST(round(CAST(CAST(holding_cum_roi AS VARCHAR) AS DECIMAL(38,18)), 4) AS DOUBLE) AS holding_r4
    FROM signals_hourly
    WHERE timestamp = (SELECT max(timestamp) FROM signals_hourly)
), nonzero AS (
    SELECT * FROM signals_hourly WHERE signal <> 0
), last_signal AS (
    SELECT n.* FROM nonzero n
    JOIN (SELECT token_id, max(timestamp) AS t FROM nonzero GROUP BY token_id) m
      ON n.token_id = m.token_id AND n.timestamp = m.t
)
SELECT l.token_id,
       l.signal AS trading_signal_hourly,
       {'value': s.signal, 'timestamp': s.timestamp,
        'returns_since_last_signal': CASE WHEN 1 + s.strategy_cum_roi <> 0
                                          THEN (1 + l.strategy_r4) / (1 + s.strategy_cum_roi) - 1 END
       } AS last_trading_signal_hourly,
       2 * l.position - 1 AS token_trend_hourly,
       l.strategy_r4 AS trading_signals_returns_hourly,
       l.holding_r4 AS holding_returns_hourly
FROM latest l
JOIN last_signal s ON l.token_id = s.token_id
