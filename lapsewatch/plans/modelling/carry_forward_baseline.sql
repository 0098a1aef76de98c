SELECT msno, (CASE t.is_churn WHEN 1 THEN 0.95 WHEN 0 THEN 0.05 ELSE 0.1 END)::DOUBLE AS is_churn
FROM score_population LEFT JOIN train_population t USING (msno)
