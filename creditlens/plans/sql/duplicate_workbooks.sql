-- Kept workbooks whose Analysis cells are identical to another kept workbook's.
WITH {workbooks},
content AS (
    SELECT f.path, coalesce(string_agg(c.row || ':' || c.col || ':' || CASE WHEN c.value IS NULL THEN 'N' ELSE 'V' || c.value END,
                                       chr(1) ORDER BY c.row, c.col), '') AS body
    FROM wb_files f LEFT JOIN wb_cells c ON c.path = f.path GROUP BY f.path
),
groups AS (
    SELECT path, count(*) OVER (PARTITION BY body) AS copies, min(path) OVER (PARTITION BY body) AS first_path FROM content
)
SELECT path, copies, first_path FROM groups WHERE copies > 1
