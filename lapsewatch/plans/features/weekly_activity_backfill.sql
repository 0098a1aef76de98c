-- uses: complete_logs
SELECT cutoff, msno,
       count(*) AS log_rows,
       count(DISTINCT log_date) AS active_days,
       avg(seconds_played) AS mean_seconds,
       max(seconds_played) AS max_seconds,
       min(seconds_played) AS min_seconds,
       median(seconds_played) AS median_seconds
FROM (SELECT *, log_date + unnest(range(8))::INT AS cutoff FROM complete_logs)
WHERE cutoff <= DATE '2017-02-28' AND dayofweek(cutoff) = dayofweek(DATE '2017-02-28')
GROUP BY cutoff, msno
