-- Sales at ten times their product's median price or more, or at a tenth of it or less.
SELECT bronze_id, product, price, median_price,
       CASE WHEN price >= 10 * median_price THEN 'high' ELSE 'low' END AS direction
FROM (
  SELECT bronze_id, product, price, median(price) OVER (PARTITION BY product) AS median_price
  FROM silver_sales
  WHERE product IS NOT NULL AND price IS NOT NULL)
WHERE median_price > 0 AND (price >= 10 * median_price OR price * 10 <= median_price)
