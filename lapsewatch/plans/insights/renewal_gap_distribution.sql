-- uses: payment_steps
SELECT is_churn, payment_gap AS gap_days, count(*) AS gap_count,
       count(*) / sum(count(*)) OVER (PARTITION BY is_churn) AS share,
       sum(count(*)) OVER (PARTITION BY is_churn ORDER BY payment_gap)
           / sum(count(*)) OVER (PARTITION BY is_churn) AS cumulative_share
FROM payment_steps JOIN train_population USING (msno)
WHERE step > 1 AND transaction_date <= DATE '2017-01-31'
GROUP BY is_churn, payment_gap
