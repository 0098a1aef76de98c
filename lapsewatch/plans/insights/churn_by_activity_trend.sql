-- uses: complete_logs
WITH usage AS (
    SELECT msno,
           sum(plays_full) FILTER (log_date BETWEEN '2017-01-01' AND '2017-01-31') AS recent,
           sum(plays_full) FILTER (log_date BETWEEN '2016-12-02' AND '2017-01-01') AS earlier
    FROM complete_logs
    GROUP BY msno
)
SELECT CASE WHEN recent < earlier THEN 'falling'
            WHEN recent >= earlier THEN 'holding'
            WHEN recent IS NOT NULL THEN 'started'
            WHEN earlier IS NOT NULL THEN 'stopped'
            ELSE 'inactive' END AS trend,
       count(*) AS subscribers,
       count(*) FILTER (is_churn = 1) AS churners,
       avg(is_churn) AS churn_rate
FROM train_population LEFT JOIN usage USING (msno)
GROUP BY trend
