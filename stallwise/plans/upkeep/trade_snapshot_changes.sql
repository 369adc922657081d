WITH lines AS (
    SELECT DISTINCT * FROM trade_daily WHERE ds IN ('20240313', '20240314')
),
cells AS (
    SELECT DISTINCT line_id, name, value
    FROM (SELECT line_id, COLUMNS(* EXCLUDE (line_id, ds))::VARCHAR FROM lines)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (line_id))))
),
updates AS (
    SELECT line_id, string_agg(name, ',' ORDER BY name) AS changed_columns
    FROM (SELECT line_id, name FROM cells GROUP BY ALL HAVING count(*) = 2)
    GROUP BY line_id
)
SELECT
    line_id,
    CASE
        WHEN count(*) = 2 THEN 'update' WHEN max(ds) = '20240314' THEN 'insert' ELSE 'delete'
    END AS change_kind,
    arg_max(order_id, ds) AS order_id,
    arg_max(sku, ds) AS sku,
    changed_columns,
    coalesce(sum(if(ds = '20240314', nmv, -nmv) * exchange_rate), 0) AS nmv_delta
FROM lines LEFT JOIN updates USING (line_id)
GROUP BY line_id, changed_columns
HAVING count(*) = 1 OR changed_columns IS NOT NULL
