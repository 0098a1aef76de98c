-- The ROC area from the churners' mean ranks, as in the Mann-Whitney test.
-- uses: transaction_profile
WITH ranked AS (
    SELECT feature, value, is_churn,
           rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST)
               + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mean_rank
    FROM (FROM transaction_profile JOIN train_population USING (msno) WHERE population = 'train')
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (population, msno, is_churn))))
)
SELECT feature,
       count(value) FILTER (is_churn = 1) AS churners,
       count(value) FILTER (is_churn = 0) AS stayers,
       avg(value) FILTER (is_churn = 1) AS churn_mean,
       avg(value) FILTER (is_churn = 0) AS stay_mean,
       (sum(mean_rank) FILTER (is_churn = 1 AND value IS NOT NULL) - churners * (churners + 1) / 2)
           / nullif(churners * stayers, 0) AS roc_area
FROM ranked
GROUP BY feature
