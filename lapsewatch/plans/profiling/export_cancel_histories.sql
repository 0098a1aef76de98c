SELECT seq, side, count(DISTINCT msno) OVER (PARTITION BY side) AS side_subscribers,
       * EXCLUDE (seq, side)
FROM (
    SELECT *, if(msno IN (SELECT msno FROM payments WHERE is_cancel = 1),
                 'cancelled', 'never_cancelled') AS side
    FROM payments
)
