-- The matrix values of training subscribers with payments, with null as 0.
-- uses: matrix_cells
SELECT msno, feature, feature_no, coalesce(value, 0) AS value
FROM matrix_cells
WHERE population = 'train' AND cohort = 'history'
