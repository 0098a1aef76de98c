-- uses: near_constant_features, feature_correlations
WITH RECURSIVE varied AS (
    SELECT feature, row_number() OVER (ORDER BY feature_no) AS turn
    FROM near_constant_features
    WHERE kept
),
ties AS (
    SELECT feature_a, feature_b, correlation, turn AS turn_a
    FROM feature_correlations JOIN varied ON feature = feature_a
    WHERE abs(correlation) > 0.95
),
rivals AS (
    SELECT feature, turn, list(feature_a) AS earlier
    FROM varied LEFT JOIN ties ON feature = feature_b
    GROUP BY feature, turn
),
walk(done, survivors) AS (
    SELECT 0::BIGINT, []::VARCHAR[]
    UNION ALL
    SELECT turn, if(list_has_any(survivors, earlier), survivors, list_append(survivors, feature))
    FROM walk JOIN rivals ON turn = done + 1
)
SELECT feature, count(feature_a) = 0 AS kept, arg_min(feature_a, turn_a) AS dropped_by,
       arg_min(correlation, turn_a) AS correlation
FROM varied
LEFT JOIN (FROM ties WHERE feature_a IN (SELECT unnest(survivors) FROM walk)) ON feature = feature_b
GROUP BY feature
