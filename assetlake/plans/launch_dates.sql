-- First priced date per asset.
SELECT token_id, min(date) AS launch_date FROM price_daily GROUP BY token_id
