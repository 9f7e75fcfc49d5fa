-- Expenses rows with a category.
SELECT * FROM expenses WHERE category IS NOT NULL
