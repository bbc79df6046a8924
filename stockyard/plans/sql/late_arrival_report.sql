WITH r AS (
    SELECT CASE WHEN regexp_full_match(shipping_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
                THEN CAST(try_strptime(shipping_date, '%m/%d/%y') AS DATE) END AS ship,
           CAST(timezone('UTC', landed_at) AS DATE) AS landed
    FROM raw_deliveries
)
SELECT CAST(date_trunc('month', landed) AS DATE) AS landing_month,
       CAST(count(ship) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE landed - ship > 7) AS BIGINT) AS late_rows,
       CAST(max(landed - ship) AS INTEGER) AS max_lag_days,
       CAST(count(*) FILTER (WHERE ship IS NULL) AS BIGINT) AS unparsed_rows
FROM r
GROUP BY 1
