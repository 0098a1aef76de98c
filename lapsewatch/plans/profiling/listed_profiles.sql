-- uses: roster
SELECT * FROM members WHERE msno IN (SELECT msno FROM roster)
