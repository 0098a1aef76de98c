-- uses: profile_features
SELECT msno, city, bd, gender, registered_via, registration_init_time, expiration_date
FROM profile_features
