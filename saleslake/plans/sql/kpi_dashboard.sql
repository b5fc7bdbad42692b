-- One unrounded dashboard row, growth of the last 30 days against all earlier sales.
WITH c AS (SELECT max(purchase_date) - INTERVAL 30 DAY AS cutoff FROM silver_sales),
a AS (
  SELECT coalesce(sum(price), 0) AS total_sales,
         count(*) AS total_orders,
         avg(price) AS avg_ticket,
         avg(rating) AS avg_rating,
         avg(freight) AS avg_freight,
         count(DISTINCT state) AS n_states,
         count(DISTINCT product) AS n_products,
         count(DISTINCT category) AS n_categories,
         count(DISTINCT seller) AS n_sellers,
         min(purchase_date) AS period_start,
         max(purchase_date) AS period_end,
         coalesce(sum(price) FILTER (WHERE purchase_date >= cutoff), 0) AS rs,
         coalesce(sum(price) FILTER (WHERE purchase_date < cutoff), 0) AS ps,
         count(*) FILTER (WHERE purchase_date >= cutoff) AS ro,
         count(*) FILTER (WHERE purchase_date < cutoff) AS po
  FROM silver_sales, c
)
SELECT total_sales, total_orders, avg_ticket, avg_rating, avg_freight, n_states, n_products,
       n_categories, n_sellers, period_start, period_end,
       TIMESTAMP '2024-07-01 06:00:00' AS updated_at,
       CASE WHEN ro > 0 AND po > 0 AND ps <> 0 THEN (rs / ps - 1) * 100 END AS sales_growth_30d,
       CASE WHEN ro > 0 AND po > 0 THEN (CAST(ro AS DOUBLE) / po - 1) * 100 END AS orders_growth_30d
FROM a
WHERE total_orders > 0
