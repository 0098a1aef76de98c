-- uses: roster, known_payments
WITH winners AS (
    SELECT population, msno, term, value, count(*) AS times
    FROM known_payments
    UNPIVOT (value FOR term IN
             (payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid))
    GROUP BY population, msno, term, value
    QUALIFY row_number() OVER (PARTITION BY population, msno, term ORDER BY times DESC, value) = 1
)
SELECT population, msno,
       max(value) FILTER (term = 'payment_method_id') AS mode_payment_method_id,
       max(if(term = 'payment_method_id', times, 0)) AS rows_payment_method_id,
       max(value) FILTER (term = 'payment_plan_days') AS mode_payment_plan_days,
       max(if(term = 'payment_plan_days', times, 0)) AS rows_payment_plan_days,
       max(value) FILTER (term = 'plan_list_price') AS mode_plan_list_price,
       max(if(term = 'plan_list_price', times, 0)) AS rows_plan_list_price,
       max(value) FILTER (term = 'actual_amount_paid') AS mode_actual_amount_paid,
       max(if(term = 'actual_amount_paid', times, 0)) AS rows_actual_amount_paid
FROM roster LEFT JOIN winners USING (population, msno)
GROUP BY population, msno
