-- Display name and sector of each catalog ticker from the first hit of its latest search payload.
WITH r AS (
  SELECT subject, arg_max(body, (requested_at, attempt, request_id)) AS body
  FROM api_responses WHERE status = 200 AND endpoint = 'search' GROUP BY subject
), h AS (
  SELECT subject,
    CASE WHEN json_valid(body) THEN json_extract_string(body, '$.quotes[0].longname') END AS ln,
    CASE WHEN json_valid(body) THEN json_extract_string(body, '$.quotes[0].shortname') END AS sn,
    CASE WHEN json_valid(body) THEN json_extract_string(body, '$.quotes[0].sectorDisp') END AS sd,
    CASE WHEN json_valid(body) THEN json_extract_string(body, '$.quotes[0].sector') END AS s
  FROM r
)
SELECT a.ticker,
  coalesce(trim(coalesce(nullif(h.ln, ''), nullif(h.sn, ''))), a.ticker) AS name,
  coalesce(trim(coalesce(nullif(h.sd, ''), nullif(h.s, ''))), 'Desconhecido') AS sector
FROM (SELECT DISTINCT ticker FROM assets WHERE ticker IS NOT NULL) a LEFT JOIN h ON h.subject = a.ticker
