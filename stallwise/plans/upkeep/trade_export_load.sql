WITH split AS (
    SELECT *,
        array_to_string(repeat(['("(?:[^"]|"")*"|[^,"]*)'], 9), ',') AS nine_fields,
        list_transform(
            regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
            lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        ) AS fields
    FROM trade_export
    WHERE line_no <> 1
),
judged AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(raw_line, nine_fields) IS NOT TRUE THEN 'shape'
            WHEN (fields[1] SIMILAR TO '[0-9]{1,18}') IS NOT TRUE OR fields[2] IS NULL THEN 'key'
            WHEN (
                fields[5] SIMILAR TO '[0-9]{4}.{15}' AND fields[5] >= '0001'
                AND try_cast(fields[5] AS TIMESTAMP)::VARCHAR = fields[5]
            ) IS NOT TRUE THEN 'time'
            WHEN fields[6] NOT SIMILAR TO '-?[0-9]{1,16}(\.[0-9]{1,2})?' THEN 'amount'
            WHEN fields[7] NOT SIMILAR TO '-?[0-9]{1,16}(\.[0-9]{1,2})?' THEN 'amount'
            WHEN fields[9] NOT IN ('0', '1') THEN 'flag'
        END AS reject_reason
    FROM split
)
SELECT
    file_name,
    line_no,
    try_cast(fields[1] AS BIGINT) AS order_id,
    fields[2] AS sku,
    fields[3] AS product_id,
    fields[4] AS product_name,
    try_cast(fields[5] AS TIMESTAMP) AS order_create_date,
    try_cast(fields[6] AS DECIMAL(18, 2)) AS unit_price,
    try_cast(fields[7] AS DECIMAL(18, 2)) AS paid_price,
    fields[8] AS voucher_code,
    try_cast(fields[9] AS INT) AS is_fulfilled,
    reject_reason
FROM judged
WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT file_name, line_no, reject_reason FROM judged WHERE reject_reason IS NOT NULL
