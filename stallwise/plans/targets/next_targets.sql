-- Next month's positive targets.
SELECT target_kind, target_name, sum(gmv_target) AS target
FROM gmv_targets
WHERE target_month = DATE '2024-04-01' AND target_name IS NOT NULL
GROUP BY ALL
HAVING target > 0
