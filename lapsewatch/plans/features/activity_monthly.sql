-- uses: aged_usage
SELECT population, msno,
       avg(COLUMNS('metric_(.*)')) FILTER (age BETWEEN 0 AND 30) AS "last_1_month_mean_\1",
       max(COLUMNS('metric_(.*)')) FILTER (age BETWEEN 0 AND 30) AS "last_1_month_max_\1",
       min(COLUMNS('metric_(.*)')) FILTER (age BETWEEN 0 AND 30) AS "last_1_month_min_\1",
       median(COLUMNS('metric_(.*)')) FILTER (age BETWEEN 0 AND 30) AS "last_1_month_median_\1",
       avg(COLUMNS('metric_(.*)')) FILTER (age BETWEEN 30 AND 60) AS "last_2_month_mean_\1",
       max(COLUMNS('metric_(.*)')) FILTER (age BETWEEN 30 AND 60) AS "last_2_month_max_\1",
       min(COLUMNS('metric_(.*)')) FILTER (age BETWEEN 30 AND 60) AS "last_2_month_min_\1",
       median(COLUMNS('metric_(.*)')) FILTER (age BETWEEN 30 AND 60) AS "last_2_month_median_\1"
FROM aged_usage
GROUP BY population, msno
