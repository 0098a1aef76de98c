-- uses: assign_cohorts
SELECT coalesce(c.cohort, 'all') AS cohort, count(*) AS subscribers, 0::BIGINT AS unscored,
       avg(-ln(if(label = 1, p, 1 - p))) AS log_loss
FROM (
    SELECT msno, t.is_churn AS label,
           CASE earlier.is_churn WHEN 1 THEN 0.95 WHEN 0 THEN 0.05 ELSE 0.1 END AS p
    FROM train_population t LEFT JOIN prior_population earlier USING (msno)
)
JOIN assign_cohorts c USING (msno)
WHERE population = 'train'
GROUP BY ROLLUP (c.cohort)
HAVING count(*) > 0
