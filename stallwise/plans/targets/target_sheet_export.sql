-- Adding 0.0 takes the sign off a negative zero.
-- uses: category_target_report
WITH headers AS (
    SELECT flatten([
        [measure || '_' || month FOR month IN ['dec', 'feb', 'jan', 'mar', 'nov']]
        FOR measure IN ['gmv', 'net_items', 'nmv', 'orders']
    ]) || [
        'gmv', 'net_items', 'nmv', 'orders', 'gmv_catmix', 'nmv_catmix', 'g2n', 'nis_catmix',
        'aiv', 'aov'
    ] AS measures
),
sheet_rows AS (
    SELECT
        sheet,
        row_number() OVER (PARTITION BY sheet ORDER BY cat1, cat2, cat3) AS row_no,
        ['cat1', 'cat2', 'cat3'][:sheet[4]::INT] || measures AS names,
        [cat1, cat2, cat3][:sheet[4]::INT]
            || list_transform(months, lambda amount: format('{:,.2f}', amount))
            || [format('{:,.2f}', gmv::DOUBLE), net_items::DECIMAL(38, 2)::TEXT]
            || [format('{:,.2f}', nmv::DOUBLE), orders::DECIMAL(38, 4)::TEXT]
            || list_transform(
                [gmv_catmix, nmv_catmix, g2n, nis_catmix],
                lambda share: format('{:.2f}%', share * 100 + 0.0)
            )
            || [format('{:,.2f}', aiv + 0.0), format('{:,.2f}', aov + 0.0)] AS cells
    FROM headers, (
        SELECT *, [UNPACK(COLUMNS('_(dec|feb|jan|mar|nov)$')::DOUBLE)] AS months
        FROM category_target_report
    )
)
SELECT
    sheet,
    row_no,
    generate_subscripts(names, 1)::INT AS column_no,
    unnest(names) AS column_name,
    unnest(cells) AS cell_text
FROM sheet_rows
