-- uses: aged_usage
SELECT population, msno,
       avg(COLUMNS('metric_(.*)')) FILTER (age BETWEEN 0 AND 7) AS "last_1_week_mean_\1",
       max(COLUMNS('metric_(.*)')) FILTER (age BETWEEN 0 AND 7) AS "last_1_week_max_\1",
       min(COLUMNS('metric_(.*)')) FILTER (age BETWEEN 0 AND 7) AS "last_1_week_min_\1",
       median(COLUMNS('metric_(.*)')) FILTER (age BETWEEN 0 AND 7) AS "last_1_week_median_\1",
       avg(COLUMNS('metric_(.*)')) FILTER (age BETWEEN 7 AND 14) AS "last_2_week_mean_\1",
       max(COLUMNS('metric_(.*)')) FILTER (age BETWEEN 7 AND 14) AS "last_2_week_max_\1",
       min(COLUMNS('metric_(.*)')) FILTER (age BETWEEN 7 AND 14) AS "last_2_week_min_\1",
       median(COLUMNS('metric_(.*)')) FILTER (age BETWEEN 7 AND 14) AS "last_2_week_median_\1"
FROM aged_usage
GROUP BY population, msno
