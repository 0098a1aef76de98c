-- uses: profile_features
SELECT msno, COLUMNS('^(city_is|age_|gender_is|register_via_is)')
FROM profile_features
