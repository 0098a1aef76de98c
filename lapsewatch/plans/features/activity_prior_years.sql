-- uses: aged_usage
SELECT population, msno,
       avg(COLUMNS('metric_(.*)')) FILTER (age BETWEEN 305 AND 640) AS "last_1_year_mean_\1",
       max(COLUMNS('metric_(.*)')) FILTER (age BETWEEN 305 AND 640) AS "last_1_year_max_\1",
       min(COLUMNS('metric_(.*)')) FILTER (age BETWEEN 305 AND 640) AS "last_1_year_min_\1",
       median(COLUMNS('metric_(.*)')) FILTER (age BETWEEN 305 AND 640) AS "last_1_year_median_\1",
       avg(COLUMNS('metric_(.*)')) FILTER (age BETWEEN 670 AND 1005) AS "last_2_year_mean_\1",
       max(COLUMNS('metric_(.*)')) FILTER (age BETWEEN 670 AND 1005) AS "last_2_year_max_\1",
       min(COLUMNS('metric_(.*)')) FILTER (age BETWEEN 670 AND 1005) AS "last_2_year_min_\1",
       median(COLUMNS('metric_(.*)')) FILTER (age BETWEEN 670 AND 1005) AS "last_2_year_median_\1"
FROM aged_usage
GROUP BY population, msno
