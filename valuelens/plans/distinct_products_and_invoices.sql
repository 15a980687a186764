-- Distinct descriptions and invoices of the raw lines.
SELECT count(DISTINCT description) AS distinct_descriptions, count(DISTINCT invoice) AS distinct_invoices
FROM invoice_lines
