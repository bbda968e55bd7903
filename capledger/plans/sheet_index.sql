-- The agency named in each sheet's title row: cell 1 of row 2, else of row 3, without the
-- title prefix.
WITH rows AS (
    SELECT DISTINCT ON (filename, sheet_no, row_no) folder, filename, sheet_no, sheet, row_no, cells
    FROM budget_cells
), firsts AS (
    SELECT folder, filename, sheet_no, sheet, row_no,
           nullif(regexp_replace(cells[1], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS c1
    FROM rows
)
SELECT folder, filename, sheet_no, sheet,
       regexp_replace(
           regexp_replace(arg_min(c1, row_no) FILTER (WHERE row_no IN (2, 3) AND c1 IS NOT NULL),
                          '^Ordinance of Estimates Recommendation for: ', ''),
           '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS agency
FROM firsts
GROUP BY folder, filename, sheet_no, sheet
