-- uses: roster, known_payments
SELECT population, msno,
       max(COLUMNS('^(payment_.*|plan_list_price|actual_amount_paid)$')) FILTER (nth_last = 2)
           AS "second_last_\1",
       max(COLUMNS('^(payment_.*|plan_list_price|actual_amount_paid)$')) FILTER (nth_last = 3)
           AS "third_last_\1"
FROM roster LEFT JOIN known_payments USING (population, msno)
GROUP BY population, msno
