-- uses: compared_values
WITH ranges AS (
    SELECT attribute, is_churn, min(value) AS low, max(value) AS high, count(*) AS total
    FROM compared_values
    GROUP BY ALL
),
bins AS (
    SELECT *, unnest(range(if(low = high, 1, 50)))::INT AS bin,
           if(low = high, 1, (high - low) / 50) AS width
    FROM ranges
),
placed AS (
    SELECT attribute, is_churn, value,
           CASE WHEN low = high THEN 0
                WHEN value = high THEN 49
                ELSE 50 * (value - low) // (high - low) END AS bin
    FROM compared_values JOIN ranges USING (attribute, is_churn)
)
SELECT attribute, is_churn, bins.bin, low + bins.bin * width AS bin_low,
       count(value) AS member_count, count(value) / (width * total) AS density
FROM bins LEFT JOIN placed USING (attribute, is_churn, bin)
GROUP BY attribute, is_churn, bins.bin, low, width, total
