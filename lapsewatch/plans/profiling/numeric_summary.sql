SELECT column_name, count(value) AS filled_count, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value
FROM (
    SELECT * REPLACE (if(isnan(seconds_played), NULL, seconds_played) AS seconds_played)
    FROM activity_logs
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (msno, log_date))))
GROUP BY column_name
