WITH today AS (SELECT max(date) AS today FROM ohlcv_daily
), grades AS (
    SELECT token_id, date, grade, max(value) AS value FROM (
        SELECT token_id, date, 'trader_grade' AS grade, trader_grade AS value FROM trader_grades
        UNION ALL SELECT token_id, date, 'ta_grade', ta_grades.ta_grade FROM daily_feeds
        UNION ALL SELECT token_id, date, 'quant_grade', quant_grades.quant_grade FROM daily_feeds
        UNION ALL SELECT token_id, date, 'investor_grade', investor_grades.investor_grade FROM daily_feeds
        UNION ALL SELECT token_id, date, 'fundamental_grade', fundamental_grades.fundamental_grade FROM daily_feeds
        UNION ALL SELECT token_id, date, 'technology_grade', technology_grades.technology_grade FROM daily_feeds
        UNION ALL SELECT token_id, date, 'valuation_grade', valuation_grades.valuation_grade FROM daily_feeds
    ) WHERE value IS NOT NULL GROUP BY ALL
), prices AS (
    SELECT token_id, date, max(close) AS price FROM ohlcv_daily, today WHERE close > 0 AND date < today GROUP BY ALL
), pairs AS (
    SELECT grade, h::INT AS horizon_days, date, value, b.price / a.price - 1 AS r
    FROM grades JOIN prices a USING (token_id, date), (VALUES (1), (7), (30)) AS horizons(h), prices b
    WHERE b.token_id = grades.token_id AND b.date = grades.date + h::INT
), ranked AS (
    SELECT grade, horizon_days, date,
           rank() OVER (PARTITION BY grade, horizon_days, date ORDER BY value)
               + (count(*) OVER (PARTITION BY grade, horizon_days, date, value) - 1) / 2 AS a,
           rank() OVER (PARTITION BY grade, horizon_days, date ORDER BY r)
               + (count(*) OVER (PARTITION BY grade, horizon_days, date, r) - 1) / 2 AS b
    FROM pairs
), daily AS (
    SELECT grade, horizon_days, corr(a, b) AS r FROM ranked GROUP BY grade, horizon_days, date
    HAVING count(*) >= 5 AND min(a) < max(a) AND min(b) < max(b)
)
SELECT grade, horizon_days, count(*) AS dates, avg(r) AS mean_correlation, stddev_samp(r) AS correlation_std
FROM daily GROUP BY ALL
