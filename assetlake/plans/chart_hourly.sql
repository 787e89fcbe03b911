-- Hourly chart series: bars full-joined with market data on (token_id, timestamp),
-- then every chart grade, signal and asset row of the resulting key.
SELECT COALESCE(o.timestamp, p.timestamp) AS timestamp,
       COALESCE(o.token_id, p.token_id) AS token_id,
       t.name, upper(t.symbol) AS token_symbol, t.cg_id,
       o.open, o.high, o.low, o.close, o.volume,
       p.price, p.market_cap, p.fully_diluted_valuation, p.circulating_supply,
       g.trader_grade, s.signal, s.position, s.holding_cum_roi, s.strategy_cum_roi
FROM ohlcv_hourly o
FULL OUTER JOIN price_hourly p ON o.token_id = p.token_id AND o.timestamp = p.timestamp
LEFT JOIN chart_grades_hourly g
       ON g.token_id = COALESCE(o.token_id, p.token_id) AND g.timestamp = COALESCE(o.timestamp, p.timestamp)
LEFT JOIN signals_hourly s
       ON s.token_id = COALESCE(o.token_id, p.token_id) AND s.timestamp = COALESCE(o.timestamp, p.timestamp)
LEFT JOIN tokens t ON t.id = COALESCE(o.token_id, p.token_id)
