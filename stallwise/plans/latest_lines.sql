-- Each line of the hourly feed in the state of its last load.
-- uses: hourly_rows
SELECT *
FROM hourly_rows
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1
