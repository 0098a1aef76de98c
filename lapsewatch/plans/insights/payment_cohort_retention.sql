-- uses: dated_payments
WITH paid AS (
    SELECT msno, transaction_date,
           date_trunc('month', min(transaction_date) OVER (PARTITION BY msno))::DATE AS first_month
    FROM dated_payments
    WHERE is_cancel = 0 AND transaction_date <= DATE '2017-02-28'
)
SELECT first_month, date_diff('month', first_month, transaction_date)::INT AS months_since,
       count(DISTINCT msno) AS payers, cohort_size, payers / cohort_size AS share
FROM paid
JOIN (SELECT first_month, count(DISTINCT msno) AS cohort_size FROM paid GROUP BY first_month)
     USING (first_month)
GROUP BY first_month, months_since, cohort_size
