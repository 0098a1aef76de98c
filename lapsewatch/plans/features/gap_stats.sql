-- uses: transaction_dynamics
SELECT population, msno, COLUMNS('^(transaction|membership_expire)_date_')
FROM transaction_dynamics
