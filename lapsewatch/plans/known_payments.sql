-- Each listed subscriber's payments up to the cutoff, numbered from both ends.
-- uses: roster, dated_payments
SELECT *,
       row_number() OVER (PARTITION BY population, msno ORDER BY transaction_date, seq) AS nth,
       row_number() OVER (PARTITION BY population, msno
                          ORDER BY transaction_date DESC, seq DESC) AS nth_last
FROM roster JOIN dated_payments USING (msno)
WHERE transaction_date <= cutoff
