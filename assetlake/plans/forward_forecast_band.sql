-- Every pair of forecast rows of one asset whose dates lie 1 to 7 days apart.
SELECT b.token_id, a.date AS anchor_date, b.date, CAST(b.date - a.date AS INTEGER) AS days_ahead,
       b.forecast, b.forecast_upper, b.forecast_lower
FROM forecasts a
JOIN forecasts b ON a.token_id = b.token_id AND b.date - a.date BETWEEN 1 AND 7
