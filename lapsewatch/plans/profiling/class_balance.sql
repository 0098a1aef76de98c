SELECT is_churn, count(*) AS subscribers,
       count(*) / (SELECT count(*) FROM train_population) AS share
FROM train_population
GROUP BY is_churn
