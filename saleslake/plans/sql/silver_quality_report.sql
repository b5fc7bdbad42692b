-- One row of data-quality counts over silver.
SELECT count(*) AS "rows",
       count(*) FILTER (WHERE price IS NULL) AS null_price,
       count(*) FILTER (WHERE category IS NULL) AS null_category,
       count(*) FILTER (WHERE state IS NULL) AS null_state,
       count(*) FILTER (WHERE purchase_date IS NULL) AS null_date,
       count(*) FILTER (WHERE state IS NOT NULL AND region = 'Outros') AS unknown_state,
       count(*) FILTER (WHERE coords_approximate) AS repaired,
       count(*) FILTER (WHERE NOT (lat IS NOT NULL AND lon IS NOT NULL AND lat BETWEEN -33 AND 5 AND lon BETWEEN -74 AND -32)) AS unusable_point
FROM silver_sales
