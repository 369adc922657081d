-- uses: category_target_report
SELECT * EXCLUDE (sheet) FROM category_target_report WHERE sheet = 'cat3'
