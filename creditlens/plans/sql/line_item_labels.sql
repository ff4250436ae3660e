-- Every distinct raw label per statement type with its kept flag, metric and row count.
WITH {line_items}
SELECT statement, label, kept, metric, count(*) AS rows FROM mapped GROUP BY ALL
