-- uses: alert_lines
SELECT * FROM alert_lines
