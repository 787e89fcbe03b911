-- Each asset's snapshots at its greatest non-NULL last_updated, identical rows once.
SELECT DISTINCT l.*
FROM live_price l
JOIN (SELECT token_id, max(last_updated) AS newest
      FROM live_price WHERE last_updated IS NOT NULL GROUP BY token_id) n
  ON l.token_id = n.token_id AND l.last_updated = n.newest
