-- In-box sales per (state, region), 4 places, average rank and equal-width tiers.
WITH g AS (
  SELECT state, region,
         round_even(coalesce(sum(price), 0) * 10000, 0) / 10000 AS total_sales,
         count(price) AS sales_count,
         round_even(avg(price) * 10000, 0) / 10000 AS avg_ticket,
         round_even(avg(rating) * 10000, 0) / 10000 AS avg_rating,
         round_even(avg(lat) * 10000, 0) / 10000 AS latitude,
         round_even(avg(lon) * 10000, 0) / 10000 AS longitude,
         round_even(avg(freight) * 10000, 0) / 10000 AS avg_freight,
         round_even(avg(distance_km) * 10000, 0) / 10000 AS avg_distance_km
  FROM silver_sales
  WHERE lat IS NOT NULL AND lon IS NOT NULL
    AND lat BETWEEN -33 AND 5 AND lon BETWEEN -74 AND -32
    AND state IS NOT NULL
  GROUP BY state, region
), r AS (
  SELECT *,
         CAST(rank() OVER (ORDER BY total_sales DESC) AS DOUBLE)
           + (count(*) OVER (PARTITION BY total_sales) - 1) / 2.0 AS sales_rank,
         min(total_sales) OVER () AS lo,
         max(total_sales) OVER () AS hi
  FROM g
)
SELECT state, region, total_sales, sales_count, avg_ticket, avg_rating, latitude, longitude,
       avg_freight, avg_distance_km, TIMESTAMP '2024-07-01 06:00:00' AS updated_at, sales_rank,
       CASE WHEN lo = hi THEN 'Média'
            WHEN total_sales <= lo + (hi - lo) / 3 THEN 'Baixa'
            WHEN total_sales <= lo + 2 * ((hi - lo) / 3) THEN 'Média'
            ELSE 'Alta' END AS performance_tier
FROM r
