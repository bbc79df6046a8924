WITH items AS (SELECT DISTINCT order_id, order_product_id AS p FROM fact_sales),
sizes AS (SELECT p, count(*) AS n FROM items GROUP BY p),
pairs AS (SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders_both
          FROM items a JOIN items b ON a.order_id = b.order_id AND a.p < b.p GROUP BY a.p, b.p)
SELECT product_a, product_b, orders_both, a.n AS orders_a, b.n AS orders_b,
       orders_both / a.n AS confidence_ab, orders_both / b.n AS confidence_ba,
       orders_both * (SELECT count(DISTINCT order_id) FROM items) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN sizes a ON a.p = product_a JOIN sizes b ON b.p = product_b
