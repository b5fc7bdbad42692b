-- The 20 products with the most rounded revenue, ties by product.
SELECT product,
       round_even(coalesce(sum(price), 0) * 100, 0) / 100 AS total_sales,
       count(price) AS sales_count,
       round_even(avg(rating) * 100, 0) / 100 AS avg_rating,
       TIMESTAMP '2024-07-01 06:00:00' AS updated_at
FROM silver_sales
WHERE product IS NOT NULL
GROUP BY product
ORDER BY total_sales DESC, product
LIMIT 20
