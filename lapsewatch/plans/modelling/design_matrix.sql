-- uses: roster, matrix_cells, near_constant_features
SELECT population, msno, is_churn, list(coalesce(value, 0) ORDER BY feature_no) AS features
FROM matrix_cells JOIN roster USING (population, msno)
WHERE cohort = 'history' AND feature IN (SELECT feature FROM near_constant_features WHERE kept)
GROUP BY population, msno, is_churn
