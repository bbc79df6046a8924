WITH active AS (
    SELECT DISTINCT order_customer_id, ship_month FROM sales_view_all WHERE ship_month IS NOT NULL
),
cohort AS (
    SELECT order_customer_id, min(ship_month) AS cohort_month FROM active GROUP BY order_customer_id
),
sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY cohort_month
)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, a.ship_month) AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS active_customers,
       CAST(max(s.cohort_size) AS BIGINT) AS cohort_size,
       count(*) / max(s.cohort_size) AS retention
FROM active a JOIN cohort c USING (order_customer_id) JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2
