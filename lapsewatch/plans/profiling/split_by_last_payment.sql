-- uses: dated_payments
SELECT payments.*, last_date
FROM payments
JOIN (SELECT msno, max(transaction_date) AS last_date FROM dated_payments GROUP BY msno)
     USING (msno)
WHERE last_date >= DATE '2016-06-30' AND msno IN (SELECT msno FROM payments WHERE is_cancel = 1)
