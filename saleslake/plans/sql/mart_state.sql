-- Revenue, priced-sale count, mean rating and mean freight per state as stored.
SELECT state,
       round_even(coalesce(sum(price), 0) * 100, 0) / 100 AS total_sales,
       count(price) AS sales_count,
       round_even(avg(rating) * 100, 0) / 100 AS avg_rating,
       round_even(avg(freight) * 100, 0) / 100 AS avg_freight,
       TIMESTAMP '2024-07-01 06:00:00' AS updated_at
FROM silver_sales
WHERE state IS NOT NULL
GROUP BY state
