-- uses: transaction_profile
SELECT population, msno, trans_all_time
FROM transaction_profile
