-- uses: dated_payments
SELECT msno,
       count(is_cancel) AS trans_all_time,
       count(*) FILTER (is_cancel = 1) AS trans_cancel_time,
       min(transaction_date) AS first_date,
       max(transaction_date) AS last_date,
       max(transaction_date) FILTER (is_cancel = 1) AS last_cancel_date,
       last(coalesce(payment_plan_days, 0) ORDER BY transaction_date, seq)
           AS latest_payment_plan_days,
       CASE WHEN min(transaction_date) > DATE '2017-01-31' THEN 'inserted'
            WHEN max(transaction_date) > DATE '2017-01-31' THEN 'updated'
            ELSE 'kept' END AS origin
FROM dated_payments
WHERE transaction_date <= DATE '2017-02-28'
GROUP BY msno
