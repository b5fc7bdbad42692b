-- Revenue, mean price, priced-sale count and mean rating per category, NumPy rounding.
SELECT category,
       round_even(coalesce(sum(price), 0) * 100, 0) / 100 AS total_sales,
       round_even(avg(price) * 100, 0) / 100 AS avg_price,
       count(price) AS sales_count,
       round_even(avg(rating) * 100, 0) / 100 AS avg_rating,
       TIMESTAMP '2024-07-01 06:00:00' AS updated_at
FROM silver_sales
WHERE category IS NOT NULL
GROUP BY category
