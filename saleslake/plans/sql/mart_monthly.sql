-- Revenue, priced-sale count and mean rating per purchase month; a NULL date is 'NaT'.
SELECT coalesce(strftime(purchase_date, '%Y-%m'), 'NaT') AS year_month,
       round_even(coalesce(sum(price), 0) * 100, 0) / 100 AS total_sales,
       count(price) AS sales_count,
       round_even(avg(rating) * 100, 0) / 100 AS avg_rating,
       TIMESTAMP '2024-07-01 06:00:00' AS updated_at
FROM silver_sales
GROUP BY 1
