-- Present and missing values of every expenses column.
WITH c AS (
  SELECT count(*) AS n, count(workbook) AS workbook, count(sheet) AS sheet, count(spent_on) AS spent_on,
    count(category) AS category, count(description) AS description, count(amount) AS amount, count(paid) AS paid,
    count(account_id) AS account_id, count(installments) AS installments, count(is_fixed) AS is_fixed
  FROM expenses
), u AS (
  UNPIVOT (SELECT * EXCLUDE (n) FROM c) ON COLUMNS(*) INTO NAME column_name VALUE cnt
)
SELECT column_name, cnt AS count, (SELECT n FROM c) - cnt AS missing,
  CASE WHEN (SELECT n FROM c) = 0 THEN 0.0 ELSE round(100.0 * ((SELECT n FROM c) - cnt) / (SELECT n FROM c), 2) END AS missing_pct
FROM u
