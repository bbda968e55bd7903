-- Versions of the bureau name listed for each program code across the yearly agency summaries.
WITH rows AS (
    SELECT DISTINCT ON (filename, sheet_no, row_no) filename, sheet_no, row_no, cells FROM agency_cells
), listed AS (
    SELECT filename, row_no,
           CAST(regexp_extract(filename, 'FY(\d{4})', 1) AS INTEGER) AS year,
           nullif(regexp_replace(cells[2], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS bureau_program,
           nullif(regexp_replace(cells[4], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS bureau_name
    FROM rows
    WHERE sheet_no = 1 AND row_no BETWEEN 8 AND 33
), firsts AS (
    SELECT bureau_program, year, bureau_name
    FROM (SELECT *, row_number() OVER (PARTITION BY bureau_program, year ORDER BY filename, row_no) AS rn
          FROM listed WHERE bureau_program IS NOT NULL AND bureau_name IS NOT NULL)
    WHERE rn = 1
), starts AS (
    SELECT *, CASE WHEN lag(bureau_name) OVER w IS NOT DISTINCT FROM bureau_name
                        AND lag(year) OVER w IS NOT NULL THEN 0 ELSE 1 END AS is_start
    FROM firsts WINDOW w AS (PARTITION BY bureau_program ORDER BY year)
), numbered AS (
    SELECT *, sum(is_start) OVER (PARTITION BY bureau_program ORDER BY year
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
    FROM starts
), versions AS (
    SELECT bureau_program, version, min(year) AS valid_from, max(year) AS valid_to,
           any_value(bureau_name) AS bureau_name, CAST(count(*) AS INTEGER) AS n_years
    FROM numbered GROUP BY bureau_program, version
)
SELECT bureau_program, valid_from, valid_to, bureau_name, n_years,
       version = max(version) OVER (PARTITION BY bureau_program) AS is_current
FROM versions
