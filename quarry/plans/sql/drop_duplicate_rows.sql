-- Each distinct expenses row once.
SELECT DISTINCT * FROM expenses
