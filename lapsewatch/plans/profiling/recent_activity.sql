-- uses: complete_logs
SELECT * FROM complete_logs WHERE log_date BETWEEN DATE '2017-01-29' AND DATE '2017-02-28'
