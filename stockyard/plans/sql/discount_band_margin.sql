SELECT discount_band, CAST(count(*) AS BIGINT) AS fact_rows,
       CAST(sum(total_sales) AS DECIMAL(38,2)) AS gross_sales,
       CAST(sum(total_discount_amount) AS DECIMAL(38,6)) AS discount,
       sum(net_profit) AS net_profit,
       CASE WHEN sum(total_sales) <> 0 THEN sum(net_profit) / CAST(sum(total_sales) AS DOUBLE) END AS margin
FROM (
    SELECT *, CASE WHEN avg_discount_rate = 0 THEN 'none'
                   WHEN avg_discount_rate > 0 AND avg_discount_rate < 0.05 THEN 'low'
                   WHEN avg_discount_rate >= 0.05 AND avg_discount_rate < 0.15 THEN 'mid'
                   WHEN avg_discount_rate >= 0.15 THEN 'high' END AS discount_band
    FROM (SELECT * REPLACE (round(avg_discount_rate, 12) AS avg_discount_rate) FROM sales_view_all) v
) b
GROUP BY discount_band
