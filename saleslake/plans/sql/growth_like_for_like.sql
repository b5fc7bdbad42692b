-- The last 30 days against the 30 days just before them.
WITH c AS (SELECT CAST(max(purchase_date) - INTERVAL 30 DAY AS DATE) AS cutoff, max(purchase_date) AS latest FROM silver_sales),
a AS (
  SELECT cutoff,
         coalesce(sum(price) FILTER (WHERE purchase_date >= cutoff AND purchase_date <= latest), 0) AS recent_sales,
         coalesce(sum(price) FILTER (WHERE purchase_date >= cutoff - INTERVAL 30 DAY AND purchase_date < cutoff), 0) AS prior_sales,
         count(*) FILTER (WHERE purchase_date >= cutoff AND purchase_date <= latest) AS recent_orders,
         count(*) FILTER (WHERE purchase_date >= cutoff - INTERVAL 30 DAY AND purchase_date < cutoff) AS prior_orders,
         count(*) AS n
  FROM silver_sales, c GROUP BY cutoff
)
SELECT cutoff, recent_sales, prior_sales,
       CASE WHEN recent_orders > 0 AND prior_orders > 0 AND prior_sales <> 0 THEN (recent_sales / prior_sales - 1) * 100 END AS sales_growth,
       recent_orders, prior_orders,
       CASE WHEN recent_orders > 0 AND prior_orders > 0 THEN (CAST(recent_orders AS DOUBLE) / prior_orders - 1) * 100 END AS orders_growth
FROM a WHERE n > 0
