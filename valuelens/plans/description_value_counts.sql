-- Lines per description.
SELECT description, count(*) AS line_count FROM invoice_lines WHERE description IS NOT NULL GROUP BY description
