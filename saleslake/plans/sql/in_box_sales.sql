-- Silver rows with both coordinates inside Brazil's box, ends included.
SELECT bronze_id, state, region, lat, lon
FROM silver_sales
WHERE lat IS NOT NULL AND lon IS NOT NULL
  AND lat BETWEEN -33 AND 5 AND lon BETWEEN -74 AND -32
