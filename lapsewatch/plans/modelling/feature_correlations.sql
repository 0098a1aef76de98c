-- uses: training_cells
WITH deviations AS (
    SELECT feature, feature_no, list(deviation ORDER BY msno) AS series,
           count(DISTINCT value) > 1 AS varies
    FROM (SELECT *, value - avg(value) OVER (PARTITION BY feature) AS deviation FROM training_cells)
    GROUP BY feature, feature_no
)
SELECT feature_a, feature_b, if(abs(r) < 1e-9, 0, r) AS correlation
FROM (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
           if(a.varies AND b.varies, list_cosine_similarity(a.series, b.series), NULL) AS r
    FROM deviations a JOIN deviations b ON a.feature_no < b.feature_no
)
