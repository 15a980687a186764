-- Type, rows and nulls per column of the raw invoice lines (NaN counts as null).
SELECT * , row_count - null_count AS non_null_count FROM (
    SELECT 'invoice' AS column_name, 1 AS column_position, 'string' AS data_type, count(*) AS row_count, count(*) - count(invoice) AS null_count FROM invoice_lines
    UNION ALL SELECT 'stock_code', 2, 'string', count(*), count(*) - count(stock_code) FROM invoice_lines
    UNION ALL SELECT 'description', 3, 'string', count(*), count(*) - count(description) FROM invoice_lines
    UNION ALL SELECT 'quantity', 4, 'bigint', count(*), count(*) - count(quantity) FROM invoice_lines
    UNION ALL SELECT 'invoice_date', 5, 'timestamp_ntz', count(*), count(*) - count(invoice_date) FROM invoice_lines
    UNION ALL SELECT 'price', 6, 'double', count(*), count(*) FILTER (WHERE price IS NULL OR (CAST(price AS VARCHAR) ILIKE '%nan%')) FROM invoice_lines
    UNION ALL SELECT 'customer_id', 7, 'bigint', count(*), count(*) - count(customer_id) FROM invoice_lines
    UNION ALL SELECT 'country', 8, 'string', count(*), count(*) - count(country) FROM invoice_lines
    UNION ALL SELECT 'ingested_at', 9, 'timestamp_ntz', count(*), count(*) - count(ingested_at) FROM invoice_lines
)
