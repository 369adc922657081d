-- uses: discount_alert_report, category_target_report, deal_ranking_report
SELECT 'alert' AS report_name, 'Output' AS sheet, '20240315' AS run_date, count(*) AS row_count
FROM discount_alert_report
UNION ALL
SELECT 'targets', sheet, '20240315', count(cat1)
FROM (VALUES ('cat1'), ('cat2'), ('cat3')) AS sheets(sheet)
LEFT JOIN category_target_report USING (sheet)
GROUP BY sheet
UNION ALL
SELECT 'deals', 'Output', '20240315', count(*)
FROM deal_ranking_report
