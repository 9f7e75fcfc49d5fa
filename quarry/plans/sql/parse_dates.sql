-- Each distinct spent_on text read strictly as day/month/four-digit year.
WITH t AS (
  SELECT spent_on, regexp_extract(trim(spent_on), '^(\d{1,2})/(\d{1,2})/(\d{4})$', ['d', 'm', 'y']) AS p
  FROM (SELECT DISTINCT spent_on FROM expenses WHERE spent_on IS NOT NULL)
)
SELECT spent_on,
  CAST(TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(p.y AS INTEGER), TRY_CAST(p.m AS INTEGER), TRY_CAST(p.d AS INTEGER)) AS DATE) AS TIMESTAMP) AS parsed
FROM t
