-- The four sales marts in one table: revenue, priced sales and mean rating per group.
WITH sales AS (
    SELECT 'mart_category' AS mart, category AS group_key, price, rating FROM silver_sales
    UNION ALL SELECT 'mart_state', state, price, rating FROM silver_sales
    UNION ALL SELECT 'mart_monthly', coalesce(strftime(purchase_date, '%Y-%m'), 'NaT'), price, rating FROM silver_sales
    UNION ALL SELECT 'mart_top_products', product, price, rating FROM silver_sales
), measured AS (
    SELECT mart, group_key,
           round_even(coalesce(sum(price), 0) * 100, 0) / 100 AS total_sales,
           count(price) AS sales_count,
           round_even(avg(rating) * 100, 0) / 100 AS avg_rating
    FROM sales
    WHERE group_key IS NOT NULL
    GROUP BY mart, group_key
)
SELECT * FROM measured
QUALIFY mart <> 'mart_top_products' OR row_number() OVER (PARTITION BY mart ORDER BY total_sales DESC, group_key) <= 20
