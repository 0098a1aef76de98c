-- Every value of the feature matrix, with its subscriber's cohort. The label has the number 0.
-- uses: feature_matrix, assign_cohorts
SELECT population, msno, cohort, unnest(names) AS feature,
       (generate_subscripts(names, 1) - 1)::INT AS feature_no, unnest(cells) AS value
FROM (
    SELECT population, msno,
           list_value(UNPACK(alias(COLUMNS(* EXCLUDE (population, msno))))) AS names,
           list_value(UNPACK(COLUMNS(* EXCLUDE (population, msno))::DOUBLE)) AS cells
    FROM feature_matrix
)
JOIN assign_cohorts USING (population, msno)
