-- uses: candidates_by_day
SELECT * EXCLUDE (side) FROM candidates_by_day WHERE side = 'new'
