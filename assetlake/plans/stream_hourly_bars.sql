SELECT token_id, date_trunc('hour', last_updated) AS timestamp,
       arg_min(current_price, (last_updated, -current_price)) AS open, max(current_price) AS high,
       min(current_price) AS low, arg_max(current_price, (last_updated, current_price)) AS close
FROM live_price WHERE last_updated IS NOT NULL AND current_price > 0
GROUP BY ALL
