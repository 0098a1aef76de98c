-- uses: dated_members, known_payments
SELECT attribute, coalesce(text, 'missing') AS value,
       count(*) AS subscribers,
       count(*) FILTER (is_churn = 1) AS churners,
       avg(is_churn) AS churn_rate,
       avg(is_churn) / (SELECT nullif(avg(is_churn), 0) FROM train_population) AS lift
FROM (
    SELECT t.is_churn,
           COLUMNS('^(city|registered_via|payment_.*|is_auto_renew|is_cancel)$')::VARCHAR,
           if(m.gender IN ('male', 'female'), m.gender, NULL) AS gender,
           strftime(registered_on, '%Y') AS register_init_year
    FROM train_population t
    LEFT JOIN dated_members m USING (msno)
    LEFT JOIN (FROM known_payments WHERE population = 'train' AND nth_last = 1) USING (msno)
) UNPIVOT INCLUDE NULLS (text FOR attribute IN (COLUMNS(* EXCLUDE (is_churn))))
GROUP BY attribute, text
