-- Uniqueness and completeness of the asset key and slug among active assets.
WITH identity AS (
    SELECT t.id AS token_id, t.cg_id
    FROM tokens t JOIN app_config c ON c.key = 'APP_URL'
    WHERE t.status = 'ACTIVE'
)
SELECT 'token_id' AS "column", 'unique' AS "check",
       (SELECT count(*) FROM (SELECT token_id FROM identity WHERE token_id IS NOT NULL
                              GROUP BY token_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'token_id', 'not_null', (SELECT count(*) FROM identity WHERE token_id IS NULL)
UNION ALL
SELECT 'cg_id', 'unique', (SELECT count(*) FROM (SELECT cg_id FROM identity WHERE cg_id IS NOT NULL
                                                  GROUP BY cg_id HAVING count(*) > 1))
UNION ALL
SELECT 'cg_id', 'not_null', (SELECT count(*) FROM identity WHERE cg_id IS NULL)
