-- Per state, the last 30 days (one shared cutoff) against all earlier sales.
WITH c AS (SELECT max(purchase_date) - INTERVAL 30 DAY AS cutoff FROM silver_sales),
a AS (
  SELECT state,
         coalesce(sum(price) FILTER (WHERE purchase_date >= cutoff), 0) AS recent_sales,
         coalesce(sum(price) FILTER (WHERE purchase_date < cutoff), 0) AS prior_sales,
         count(*) FILTER (WHERE purchase_date >= cutoff) AS recent_orders,
         count(*) FILTER (WHERE purchase_date < cutoff) AS prior_orders
  FROM silver_sales, c WHERE state IS NOT NULL GROUP BY state
)
SELECT state, recent_sales, prior_sales,
       CASE WHEN recent_orders > 0 AND prior_orders > 0 AND prior_sales <> 0 THEN (recent_sales / prior_sales - 1) * 100 END AS sales_growth_30d,
       recent_orders, prior_orders,
       CASE WHEN recent_orders > 0 AND prior_orders > 0 THEN (CAST(recent_orders AS DOUBLE) / prior_orders - 1) * 100 END AS orders_growth_30d
FROM a
