-- Each distinct paid text with the boolean its trimmed, lower-cased word reads as.
SELECT paid,
  CASE WHEN lower(trim(paid)) IN ('true', 'yes', 'y', 'sim', 's', 'verdadeiro', '1') THEN true
       WHEN lower(trim(paid)) IN ('false', 'no', 'n', 'nao', 'não', 'falso', '0') THEN false END AS parsed
FROM (SELECT DISTINCT paid FROM expenses WHERE paid IS NOT NULL)
