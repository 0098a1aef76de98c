-- Log rows with a valid date and no null or NaN.
SELECT * FROM (
    SELECT * REPLACE (try_strptime(log_date::VARCHAR, '%Y%m%d')::DATE AS log_date)
    FROM activity_logs
    WHERE activity_logs.log_date BETWEEN 10000000 AND 99999999
)
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(seconds_played)
