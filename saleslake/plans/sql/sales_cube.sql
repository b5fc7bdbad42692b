-- Every subset of five dimensions; level names those that a row is broken down by.
SELECT concat_ws(',',
         CASE WHEN grouping(year_month) = 0 THEN 'year_month' END,
         CASE WHEN grouping(region) = 0 THEN 'region' END,
         CASE WHEN grouping(state) = 0 THEN 'state' END,
         CASE WHEN grouping(category) = 0 THEN 'category' END,
         CASE WHEN grouping(payment_type) = 0 THEN 'payment_type' END) AS level,
       year_month, region, state, category, payment_type,
       coalesce(sum(price), 0) AS total_sales,
       count(*) AS orders,
       avg(rating) AS avg_rating,
       count(DISTINCT seller) AS n_sellers
FROM (SELECT *, coalesce(strftime(purchase_date, '%Y-%m'), 'NaT') AS year_month FROM silver_sales)
GROUP BY CUBE (year_month, region, state, category, payment_type)
