SELECT o.order_id, o.order_customer_id, o.order_product_id, o.order_quantity, o.product_price,
       NOT EXISTS (SELECT 1 FROM customer_dim c WHERE c.customer_id = o.order_customer_id) AS no_customer,
       NOT EXISTS (SELECT 1 FROM product_dim p WHERE p.product_id = o.order_product_id) AS no_product,
       NOT EXISTS (SELECT 1 FROM delivery_dim d WHERE d.delivery_id = o.order_id) AS no_delivery
FROM order_dim o
WHERE NOT EXISTS (SELECT 1 FROM customer_dim c WHERE c.customer_id = o.order_customer_id)
   OR NOT EXISTS (SELECT 1 FROM product_dim p WHERE p.product_id = o.order_product_id)
   OR NOT EXISTS (SELECT 1 FROM delivery_dim d WHERE d.delivery_id = o.order_id)
