-- Active assets paired with every page-prefix setting.
SELECT t.id AS token_id, t.name AS token_name, upper(t.symbol) AS token_symbol, t.cg_id,
       c.value || t.cg_id AS token_url, t.is_stablecoin
FROM tokens t
JOIN app_config c ON c.key = 'APP_URL'
WHERE t.status = 'ACTIVE'
