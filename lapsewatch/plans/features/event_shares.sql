-- uses: transaction_profile
SELECT population, msno, COLUMNS('_freq$')
FROM transaction_profile
