-- uses: export_cancel_histories
SELECT DISTINCT msno, side FROM export_cancel_histories
