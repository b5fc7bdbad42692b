-- Every seller's rounded revenue and share of all sellers' rounded revenue.
WITH g AS (
  SELECT seller, round_even(coalesce(sum(price), 0) * 100, 0) / 100 AS total_sales
  FROM silver_sales WHERE seller IS NOT NULL GROUP BY seller
)
SELECT seller, total_sales,
       round_even(total_sales / nullif(sum(total_sales) OVER (), 0) * 100 * 100, 0) / 100 AS sales_share
FROM g
