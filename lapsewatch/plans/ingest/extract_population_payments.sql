-- uses: roster, dated_payments
SELECT population, p.*
FROM roster JOIN dated_payments p ON p.msno = roster.msno AND transaction_date <= cutoff
