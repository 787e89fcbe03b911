-- Latest daily trader grade rounded to 2 places, and its change: the rounded grade
-- against the raw previous row (0 when none), as a percentage rounded to 2 places.
WITH ordered AS (
    SELECT token_id, date, trader_grade,
           lag(trader_grade, 1, 0) OVER (PARTITION BY token_id
                                         ORDER BY date ASC NULLS LAST, trader_grade ASC NULLS LAST) AS prev
    FROM trader_grades
), rounded AS (
    SELECT token_id, date, prev,
           CAST(round(CAST(CAST(trader_grade AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS grade
    FROM ordered
    WHERE date = (SELECT max(date) FROM trader_grades)
)
SELECT token_id, grade AS trader_grade,
       CASE WHEN prev > 0
            THEN CAST(round(CAST(CAST((grade - prev) / prev * 100 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE)
       END AS trader_grade_24h_pct_change
FROM rounded
