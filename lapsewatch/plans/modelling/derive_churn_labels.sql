-- uses: dated_payments
WITH known AS (
    SELECT * FROM dated_payments
    WHERE transaction_date <= DATE '2017-03-15' AND membership_expire_date IS NOT NULL
), cutoffs AS (
    SELECT DISTINCT date_trunc('month', membership_expire_date)::DATE - 1 AS cutoff FROM known
), expiring AS (
    SELECT cutoff, msno, arg_max(membership_expire_date, (transaction_date, seq)) AS expiry
    FROM cutoffs JOIN known ON transaction_date <= cutoff
    WHERE cutoff <= DATE '2017-02-28'
    GROUP BY cutoff, msno
    HAVING expiry BETWEEN cutoff + 1 AND last_day(cutoff + 1)
)
SELECT cutoff, e.msno, expiry, min(transaction_date) AS renewed_on,
       CASE WHEN count(seq) > 0 THEN 0 WHEN expiry + 30 <= DATE '2017-03-15' THEN 1 END AS is_churn
FROM expiring e
LEFT JOIN known k ON k.msno = e.msno AND is_cancel = 0 AND membership_expire_date > expiry
                 AND transaction_date > cutoff AND transaction_date <= expiry + 30
GROUP BY cutoff, e.msno, expiry
