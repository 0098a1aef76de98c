-- uses: carry_forward_baseline, assign_cohorts
SELECT coalesce(c.cohort, 'all') AS cohort,
       count(*) AS subscribers,
       avg(is_churn) AS mean_score,
       if(stddev_samp(is_churn) < 1e-9, 0, stddev_samp(is_churn)) AS sd_score,
       min(is_churn) AS min_score,
       quantile_cont(is_churn, 0.25) AS q25,
       quantile_cont(is_churn, 0.5) AS q50,
       quantile_cont(is_churn, 0.75) AS q75,
       max(is_churn) AS max_score,
       count(*) FILTER (is_churn > 0.5) AS above_half
FROM carry_forward_baseline JOIN assign_cohorts c USING (msno)
WHERE population = 'score'
GROUP BY ROLLUP (c.cohort)
