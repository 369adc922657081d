-- uses: distinct_alerts
SELECT * FROM distinct_alerts
