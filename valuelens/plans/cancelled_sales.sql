-- Each cancelled line with the latest earlier sale of the same customer, product, price and quantity.
WITH sales AS (__CLEAN_INVOICE_LINES__),
cancelled AS (
    SELECT row_number() OVER () AS line, *
    FROM invoice_lines
    WHERE strpos(invoice, 'C') > 0 AND quantity < 0 AND customer_id IS NOT NULL AND stock_code IS NOT NULL
      AND invoice_date IS NOT NULL AND price IS NOT NULL AND NOT (CAST(price AS VARCHAR) ILIKE '%nan%')
),
matched AS (
    SELECT c.line, max(struct_pack(sale_date := s.invoice_date, sale_invoice := s.invoice)) AS sale
    FROM cancelled c JOIN sales s ON s.customer_id = c.customer_id AND s.stock_code = c.stock_code
        AND s.price = c.price AND s.quantity = -c.quantity AND s.invoice_date <= c.invoice_date
    GROUP BY c.line
)
SELECT invoice, stock_code, customer_id, quantity, price, invoice_date, sale.sale_invoice AS sale_invoice,
       sale.sale_date AS sale_date,
       CAST(floor(date_diff('microsecond', sale.sale_date, invoice_date) / 86400000000.0) AS BIGINT) AS days_to_cancel,
       CAST(-CAST(quantity AS DECIMAL(20, 0)) * CAST(price AS DECIMAL(18, 2)) AS DOUBLE) AS cancelled_value
FROM cancelled LEFT JOIN matched USING (line)
