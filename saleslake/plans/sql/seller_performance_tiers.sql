-- Sellers in three equal-width tiers of rounded revenue.
WITH g AS (
  SELECT seller, round_even(coalesce(sum(price), 0) * 100, 0) / 100 AS total_sales
  FROM silver_sales WHERE seller IS NOT NULL GROUP BY seller
), r AS (SELECT *, min(total_sales) OVER () AS lo, max(total_sales) OVER () AS hi FROM g)
SELECT seller, total_sales,
       CASE WHEN lo = hi THEN 'Média'
            WHEN total_sales <= lo + (hi - lo) / 3 THEN 'Baixa'
            WHEN total_sales <= lo + 2 * ((hi - lo) / 3) THEN 'Média'
            ELSE 'Alta' END AS performance_tier
FROM r
