-- uses: roster
SELECT age_range, count(bd) AS member_count, min(bd) AS min_age, max(bd) AS max_age,
       avg(bd) AS mean_age
FROM (VALUES ('all', -2147483648, 2147483647), ('0_100', 0, 100), ('10_80', 10, 80))
     ranges(age_range, low, high)
LEFT JOIN (FROM members WHERE msno IN (SELECT msno FROM roster)) ON bd BETWEEN low AND high
GROUP BY age_range
