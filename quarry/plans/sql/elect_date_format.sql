-- The candidate date format that reads the most trimmed spent_on values; ties to the earlier candidate.
WITH v AS (SELECT trim(spent_on) AS t FROM expenses WHERE spent_on IS NOT NULL),
f AS (
  SELECT * FROM (VALUES
    (1, '%Y-%m-%d', '^(\d{4})-(\d{1,2})-(\d{1,2})$', 'ymd'),
    (2, '%d/%m/%Y', '^(\d{1,2})/(\d{1,2})/(\d{4})$', 'dmY'),
    (3, '%d/%m/%y', '^(\d{1,2})/(\d{1,2})/(\d{2})$', 'dmy'),
    (4, '%d-%m-%Y', '^(\d{1,2})-(\d{1,2})-(\d{4})$', 'dmY'),
    (5, '%Y/%m/%d', '^(\d{4})/(\d{1,2})/(\d{1,2})$', 'ymd'),
    (6, '%Y-%m-%d %H:%M:%S', '^(\d{4})-(\d{1,2})-(\d{1,2}) ([01]?\d|2[0-3]):([0-5]?\d):([0-5]?\d)$', 'ymd'),
    (7, '%d/%m/%Y %H:%M:%S', '^(\d{1,2})/(\d{1,2})/(\d{4}) ([01]?\d|2[0-3]):([0-5]?\d):([0-5]?\d)$', 'dmY')
  ) AS t(k, fmt, rx, layout)
), parts AS (
  SELECT f.k, f.fmt, v.t, f.layout,
    TRY_CAST(regexp_extract(v.t, f.rx, 1) AS INTEGER) AS a, TRY_CAST(regexp_extract(v.t, f.rx, 2) AS INTEGER) AS b,
    TRY_CAST(regexp_extract(v.t, f.rx, 3) AS INTEGER) AS c, regexp_matches(v.t, f.rx) AS shaped
  FROM f, v
), ok AS (
  SELECT k, fmt, t, shaped AND TRY_CAST(CASE layout
      WHEN 'ymd' THEN printf('%04d-%02d-%02d', a, b, c)
      WHEN 'dmY' THEN printf('%04d-%02d-%02d', c, b, a)
      ELSE printf('%04d-%02d-%02d', CASE WHEN c >= 69 THEN 1900 + c ELSE 2000 + c END, b, a) END AS DATE) IS NOT NULL AS hit
  FROM parts
), s AS (
  SELECT k, fmt, count(*) FILTER (WHERE hit) AS hits, count(*) AS n, min(t) FILTER (WHERE NOT hit) AS failed FROM ok GROUP BY k, fmt
), best AS (SELECT * FROM s WHERE hits > 0 ORDER BY hits DESC, k LIMIT 1)
SELECT 'spent_on' AS column_name, (SELECT fmt FROM best) AS date_format,
  coalesce((SELECT hits / n FROM best), 0.0) AS ratio, (SELECT failed FROM best) AS failed_sample
