-- uses: roster
SELECT msno FROM roster EXCEPT SELECT msno FROM members
