-- uses: transaction_profile
SELECT population, msno, tran_start_to_end
FROM transaction_profile
