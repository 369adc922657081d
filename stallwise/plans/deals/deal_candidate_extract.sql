-- uses: deal_candidates
SELECT * FROM deal_candidates
