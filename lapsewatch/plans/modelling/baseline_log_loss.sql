WITH predictions AS (
    SELECT scorer, label, greatest(least(p::DOUBLE, 1 - 1e-15), 1e-15) AS p
    FROM (
        SELECT t.is_churn AS label, 0.00 AS all_zero, 0.10 AS constant,
               CASE p.is_churn WHEN 1 THEN 0.95 WHEN 0 THEN 0.05 ELSE 0.10 END AS carry_forward
        FROM train_population t LEFT JOIN prior_population p USING (msno)
    ) UNPIVOT (p FOR scorer IN (all_zero, constant, carry_forward))
)
SELECT scorer, count(label) AS subscribers, avg(-ln(if(label = 1, p, 1 - p))) AS log_loss
FROM (VALUES ('all_zero'), ('constant'), ('carry_forward')) scorers(scorer)
LEFT JOIN predictions USING (scorer)
GROUP BY scorer
