-- Every product's rounded revenue and average descending rank.
WITH g AS (
  SELECT product, round_even(coalesce(sum(price), 0) * 100, 0) / 100 AS total_sales
  FROM silver_sales WHERE product IS NOT NULL GROUP BY product
)
SELECT product, total_sales,
       CAST(rank() OVER (ORDER BY total_sales DESC) AS DOUBLE)
         + (count(*) OVER (PARTITION BY total_sales) - 1) / 2.0 AS sales_rank
FROM g
