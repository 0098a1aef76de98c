-- uses: transaction_profile
SELECT population, msno, trans_cancel_time, trans_no_cancel_time,
       is_auto_renew_count, not_auto_renew_count
FROM transaction_profile
