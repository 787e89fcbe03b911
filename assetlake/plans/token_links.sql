-- Cleaned community links of active assets.
SELECT t.id AS token_id,
       CASE WHEN t.github_url IS NULL OR t.github_url IN ('', 'null') THEN NULL
            WHEN position('[' IN t.github_url) = 0 THEN t.github_url
            WHEN json_valid(t.github_url) THEN json_extract_string(t.github_url, '$[0]') END AS github_url,
       CASE WHEN t.cg_subreddit_url IN ('', 'null', 'https://www.reddit.com') THEN NULL
            ELSE t.cg_subreddit_url END AS subreddit,
       CASE WHEN t.cg_telegram_channel IN ('', 'null') THEN NULL
            ELSE 'https://telegram.me/' || t.cg_telegram_channel END AS telegram_channel,
       CASE WHEN t.twitter IN ('', 'null') THEN NULL ELSE 'twitter.com/' || t.twitter END AS twitter_url,
       CASE WHEN t.website IN ('', 'null') THEN NULL
            WHEN contains(t.website, 'reddit') AND NOT COALESCE(contains(lower(t.name), 'reddit'), true) THEN NULL
            ELSE t.website END AS website
FROM tokens t
JOIN app_config c ON c.key = 'APP_URL'
WHERE t.status = 'ACTIVE'
