-- Ten states by rounded revenue, with shares of all states' rounded revenue.
WITH g AS (
  SELECT state,
         round_even(coalesce(sum(price), 0) * 100, 0) / 100 AS total_sales,
         count(price) AS order_count,
         round_even(avg(price) * 100, 0) / 100 AS avg_ticket,
         round_even(avg(rating) * 100, 0) / 100 AS avg_rating,
         round_even(avg(freight) * 100, 0) / 100 AS avg_freight
  FROM silver_sales WHERE state IS NOT NULL GROUP BY state
)
SELECT state, total_sales, order_count, avg_ticket, avg_rating, avg_freight,
       round_even(total_sales / nullif(sum(total_sales) OVER (), 0) * 100 * 100, 0) / 100 AS sales_share,
       TIMESTAMP '2024-07-01 06:00:00' AS updated_at
FROM g
ORDER BY total_sales DESC, state
LIMIT 10
