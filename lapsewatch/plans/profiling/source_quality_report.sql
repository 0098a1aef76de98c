WITH cells AS (
    SELECT 'members' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM members)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'payments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM payments)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'activity_logs', * FROM (SELECT COLUMNS(*)::VARCHAR FROM activity_logs)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
       count(*) AS row_count,
       count(*) FILTER (text IS NULL OR (column_name = 'seconds_played' AND text LIKE '%nan'))
           AS missing_count,
       count(*) FILTER (
           text IS NOT NULL AND CASE
               WHEN column_name LIKE '%_date' OR column_name = 'registration_init_time'
                   THEN length(text) <> 8 OR try_strptime(text, '%Y%m%d') IS NULL
               WHEN column_name = 'bd' THEN try_cast(text AS INT) NOT BETWEEN 0 AND 100
               WHEN column_name = 'gender' THEN text NOT IN ('male', 'female')
               WHEN column_name IN ('is_auto_renew', 'is_cancel') THEN text NOT IN ('0', '1')
               WHEN table_name = 'activity_logs' AND column_name <> 'msno'
                   THEN try_cast(text AS DOUBLE) < 0
           END
       ) AS invalid_count
FROM cells
GROUP BY table_name, column_name
