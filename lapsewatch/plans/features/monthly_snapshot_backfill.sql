-- uses: dated_payments
SELECT cutoff, msno,
       count(is_cancel) AS trans_all_time,
       count(*) FILTER (is_cancel = 1) AS trans_cancel_time,
       count(*) FILTER (is_auto_renew = 1) AS is_auto_renew_count,
       max(cutoff - transaction_date)::INT AS tran_start_to_end,
       (min(cutoff - transaction_date) FILTER (is_cancel = 1))::INT AS last_cancel_to_end,
       last(coalesce(payment_plan_days, 0) ORDER BY transaction_date, seq)
           AS latest_payment_plan_days,
       last(coalesce(actual_amount_paid, 0) ORDER BY transaction_date, seq)
           AS latest_actual_amount_paid
FROM (SELECT last_day(DATE '2016-03-01' + to_months(n::INT)) AS cutoff FROM range(12) months(n))
JOIN dated_payments ON transaction_date <= cutoff
GROUP BY cutoff, msno
