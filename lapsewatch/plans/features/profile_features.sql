-- uses: dated_members
SELECT msno, city, bd,
       CASE m.gender WHEN 'male' THEN 1 WHEN 'female' THEN 0 END AS gender,
       registered_via,
       strftime(registered_on, '%Y%m%d')::INT AS registration_init_time,
       strftime(expires_on, '%Y%m%d')::INT AS expiration_date,
       if(city = 1, 2, 1) AS city_is_one,
       if(bd = 0, 2, 1) AS age_is_zero,
       if(bd < 0, 2, 1) AS age_is_neg,
       if(bd > 100, 2, 1) AS age_larger_100,
       if(bd BETWEEN 11 AND 79, 2, 1) AS age_between_10_80,
       if(m.gender IS NULL, 2, 1) AS gender_is_nan,
       if(registered_via = 7, 2, 1) AS register_via_is_7,
       if(registered_via = 9, 2, 1) AS register_via_is_9,
       if(registered_via = 13, 2, 1) AS register_via_is_13,
       year(registered_on)::INT AS register_init_year,
       year(expires_on)::INT AS expiration_year,
       dayofyear(expires_on)::INT AS expiration_date_dayofyear,
       month(expires_on)::INT AS expiration_date_month,
       year(expires_on)::INT AS expiration_date_year
FROM dated_members m
