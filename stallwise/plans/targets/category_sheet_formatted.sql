-- Adding 0.0 takes the sign off a negative zero.
-- uses: category_target_report
SELECT
    sheet, cat1, cat2, cat3,
    format('{:,.2f}', gmv::DOUBLE) AS gmv,
    format('{:,.2f}', nmv::DOUBLE) AS nmv,
    format('{:.2f}%', gmv_catmix * 100 + 0.0) AS gmv_catmix,
    format('{:.2f}%', nmv_catmix * 100 + 0.0) AS nmv_catmix,
    format('{:.2f}%', g2n * 100 + 0.0) AS g2n,
    format('{:.2f}%', nis_catmix * 100 + 0.0) AS nis_catmix,
    format('{:,.2f}', aiv + 0.0) AS aiv,
    format('{:,.2f}', aov + 0.0) AS aov
FROM category_target_report
