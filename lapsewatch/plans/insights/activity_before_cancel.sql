-- uses: dated_payments, complete_logs
SELECT seq, p.msno, transaction_date AS cancel_date,
       count(*) FILTER (log_date >= transaction_date - 7) AS week_1_rows,
       count(*) FILTER (log_date <= transaction_date - 7) AS week_2_rows,
       avg(seconds_played) FILTER (log_date >= transaction_date - 7) AS week_1_mean_seconds,
       avg(seconds_played) FILTER (log_date <= transaction_date - 7) AS week_2_mean_seconds
FROM (FROM dated_payments WHERE is_cancel = 1) p
LEFT JOIN complete_logs l
       ON l.msno = p.msno AND log_date BETWEEN transaction_date - 14 AND transaction_date
GROUP BY seq, p.msno, transaction_date
