-- Current daily signal state full-joined with each asset's last non-zero signal.
WITH latest AS (
    SELECT token_id, signal, last_signal,
           CAST(round(CAST(CAST(strategy_cumulative_roi AS VARCHAR) AS DECIMAL(38,18)), 4) AS DOUBLE) AS strategy_r4,
           CAST(round(CAST(CAST(holding_cumulative_roi AS VARCHAR) AS DECIMAL(38,18)), 4) AS DOUBLE) AS holding_r4
    FROM signals_daily
    WHERE date = (SELECT max(date) FROM signals_daily)
), nonzero AS (
    SELECT * FROM signals_daily WHERE signal <> 0
), last_signal AS (
    SELECT n.* FROM nonzero n
    JOIN (SELECT token_id, max(date) AS d FROM nonzero GROUP BY token_id) m
      ON n.token_id = m.token_id AND n.date = m.d
)
SELECT COALESCE(l.token_id, s.token_id) AS token_id,
       l.signal AS trading_signal,
       l.last_signal AS token_trend,
       {'value': s.signal, 'timestamp': CAST(s.date AS TIMESTAMP),
        'returns_since_last_signal': CASE WHEN 1 + s.strategy_cumulative_roi <> 0
                                          THEN (1 + l.strategy_r4) / (1 + s.strategy_cumulative_roi) - 1 END
       } AS last_trading_signal,
       l.strategy_r4 AS trading_signals_returns,
       l.holding_r4 AS holding_returns
FROM latest l
FULL OUTER JOIN last_signal s ON l.token_id = s.token_id
