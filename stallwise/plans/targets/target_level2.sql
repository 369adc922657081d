-- uses: category_target_report
SELECT * EXCLUDE (sheet, cat3) FROM category_target_report WHERE sheet = 'cat2'
