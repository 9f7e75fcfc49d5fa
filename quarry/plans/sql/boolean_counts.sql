-- Rows whose paid word reads true and false.
SELECT true AS value, count(*) FILTER (WHERE lower(trim(paid)) IN ('true', 'yes', 'y', 'sim', 's', 'verdadeiro', '1')) AS count FROM expenses
UNION ALL
SELECT false, count(*) FILTER (WHERE lower(trim(paid)) IN ('false', 'no', 'n', 'nao', 'não', 'falso', '0')) FROM expenses
