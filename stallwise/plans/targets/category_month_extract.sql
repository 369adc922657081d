-- uses: target_base
SELECT * FROM target_base
