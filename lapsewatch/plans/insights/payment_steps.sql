-- uses: dated_payments
SELECT seq, msno, transaction_date,
       row_number() OVER history AS step,
       lag(payment_method_id, 1) OVER history AS prev1_payment_method_id,
       lag(payment_method_id, 2) OVER history AS prev2_payment_method_id,
       lag(payment_plan_days, 1) OVER history AS prev1_payment_plan_days,
       lag(payment_plan_days, 2) OVER history AS prev2_payment_plan_days,
       lag(plan_list_price, 1) OVER history AS prev1_plan_list_price,
       lag(plan_list_price, 2) OVER history AS prev2_plan_list_price,
       lag(actual_amount_paid, 1) OVER history AS prev1_actual_amount_paid,
       lag(actual_amount_paid, 2) OVER history AS prev2_actual_amount_paid,
       (transaction_date - lag(transaction_date) OVER history)::INT AS payment_gap,
       (membership_expire_date - lag(membership_expire_date) OVER history)::INT AS expiry_gap
FROM dated_payments
WINDOW history AS (PARTITION BY msno ORDER BY transaction_date, seq)
