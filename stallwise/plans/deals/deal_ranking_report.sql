-- uses: deal_ranking
SELECT * FROM deal_ranking
