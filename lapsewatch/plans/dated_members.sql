-- Profiles with their dates as calendar dates.
SELECT *,
       CASE WHEN registration_init_time BETWEEN 10000000 AND 99999999
            THEN try_strptime(registration_init_time::VARCHAR, '%Y%m%d')::DATE
       END AS registered_on,
       CASE WHEN expiration_date BETWEEN 10000000 AND 99999999
            THEN try_strptime(expiration_date::VARCHAR, '%Y%m%d')::DATE
       END AS expires_on
FROM members
