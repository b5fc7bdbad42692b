-- Monthly revenue, priced-sale count and mean rating per region.
SELECT region, coalesce(strftime(purchase_date, '%Y-%m'), 'NaT') AS year_month,
       round_even(coalesce(sum(price), 0) * 100, 0) / 100 AS total_sales,
       count(price) AS sales_count,
       round_even(avg(rating) * 100, 0) / 100 AS avg_rating
FROM silver_sales
GROUP BY 1, 2
