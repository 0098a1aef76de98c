SELECT * FROM payments WHERE is_cancel = 1
