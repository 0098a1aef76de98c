-- uses: profile_features
SELECT msno, COLUMNS('(year|month)$')
FROM profile_features
