-- uses: transaction_profile
SELECT population, msno, COLUMNS('_change$')
FROM transaction_profile
