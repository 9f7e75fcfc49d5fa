-- Each distinct amount text read as a number: marks and spaces removed, comma as decimal mark.
WITH s AS (
  SELECT amount, regexp_replace(amount, '[R$€£\s\x{00A0}]', '', 'g') AS t
  FROM (SELECT DISTINCT amount FROM expenses WHERE amount IS NOT NULL)
), n AS (
  SELECT amount, CASE WHEN contains(t, ',') THEN replace(replace(t, '.', ''), ',', '.') ELSE t END AS t FROM s
), v AS (
  SELECT amount, CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(t AS DOUBLE) END AS value FROM n
)
SELECT amount, CASE WHEN NOT isinf(value) THEN value END AS value FROM v
