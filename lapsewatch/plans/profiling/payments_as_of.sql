-- uses: dated_payments
SELECT * FROM dated_payments WHERE transaction_date <= DATE '2017-01-31'
