-- Each sale labelled against the latest purchase date minus 30 days.
SELECT bronze_id, purchase_date,
       CASE WHEN purchase_date >= (SELECT max(purchase_date) - INTERVAL 30 DAY FROM silver_sales) THEN 'recent'
            WHEN purchase_date < (SELECT max(purchase_date) - INTERVAL 30 DAY FROM silver_sales) THEN 'prior'
       END AS period
FROM silver_sales
