-- Project-years printed as a Total more than once in the budget workbooks.
WITH rows AS (
    SELECT DISTINCT ON (filename, sheet_no, row_no) filename, sheet_no, row_no,
           list_transform(cells, lambda x: nullif(regexp_replace(x, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '')) AS c
    FROM budget_cells
    WHERE folder = 'budget'
), named AS (
    SELECT filename, sheet_no, row_no, c[2] AS key0, c[3] AS value,
           TRY_CAST(nullif(regexp_extract(c[5], '\d+$'), '') AS INTEGER) AS impact,
           c[7] AS appropriated, c[8] AS agency, c[9] AS planning, c[10] AS bof, c[13] AS boe,
           c[15] AS budget, c[18] AS total
    FROM rows
), keyed AS (
    SELECT *, CASE WHEN regexp_matches(key0, '\d{3}-\d{3}') THEN key0 END AS cip_row,
              CASE WHEN impact IS NULL THEN key0 END AS key
    FROM named
), tagged AS (
    SELECT *,
           CASE WHEN key = 'Location:' THEN value END AS loc_row,
           CASE WHEN key = 'Description:' THEN value END AS desc_row,
           CASE WHEN cip_row IS NOT NULL THEN value END AS title_row,
           CASE WHEN cip_row IS NOT NULL THEN cip_row
                WHEN lag(key) OVER (PARTITION BY filename, sheet_no ORDER BY row_no) = 'Source of Funds' THEN 'Source'
                WHEN key = 'Total' THEN 'Total' END AS amt_row
    FROM keyed
), carried AS (
    SELECT *,
           last_value(loc_row IGNORE NULLS) OVER w AS location,
           last_value(desc_row IGNORE NULLS) OVER w AS project_desc,
           last_value(title_row IGNORE NULLS) OVER w AS project_title,
           last_value(cip_row IGNORE NULLS) OVER w AS cip_number,
           last_value(amt_row IGNORE NULLS) OVER w AS amt_type,
           last_value(impact IGNORE NULLS) OVER w AS impact_carried
    FROM tagged
    WINDOW w AS (PARTITION BY filename, sheet_no ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), kept AS (
    SELECT * FROM carried WHERE amt_type IN ('Source', 'Total') AND key IS NOT NULL
), amounts AS (
    SELECT *,
           list_transform([appropriated, agency, planning, bof, boe, budget, total],
               lambda x: CASE WHEN regexp_full_match(replace(regexp_replace(x, 'Zero', '0'), ',', ''), '[+-]?\d+')
                          AND TRY_CAST(replace(regexp_replace(x, 'Zero', '0'), ',', '') AS BIGINT)
                              BETWEEN -2147483648 AND 2147483647
                         THEN CAST(replace(regexp_replace(x, 'Zero', '0'), ',', '') AS BIGINT) * 1000 END) AS a,
           CASE WHEN amt_type = 'Source' THEN key END AS source
    FROM kept
), coded AS (
    SELECT *, TRY_CAST(nullif(regexp_extract(source, '^\d+'), '') AS INTEGER) AS source_code FROM amounts
), files AS (
    SELECT filename, CAST(2013 + row_number() OVER (ORDER BY filename) AS INTEGER) AS fiscal_year
    FROM (SELECT DISTINCT filename FROM budget_cells WHERE folder = 'budget')
), grid AS (
    SELECT c.filename, c.sheet_no, c.row_no, c.cip_number, c.amt_type, f.fiscal_year,
           c.a[2] AS agency_amt, c.a[3] AS planning_amt, c.a[4] AS bof_amt, c.a[5] AS boe_amt, c.a[6] AS budget_amt
    FROM coded c JOIN files f USING (filename)
)
SELECT fiscal_year, cip_number, count(*) AS n_rows, count(DISTINCT (filename, sheet_no)) AS n_sheets,
       list_sort(list_distinct(list(budget_amt) FILTER (WHERE budget_amt IS NOT NULL))) AS budget_values,
       len(list_distinct(list(budget_amt) FILTER (WHERE budget_amt IS NOT NULL))) > 1 AS conflicting
FROM grid
WHERE amt_type = 'Total' AND cip_number IS NOT NULL
GROUP BY fiscal_year, cip_number
HAVING count(*) >= 2
