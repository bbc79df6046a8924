SELECT fact_id, order_id, order_customer_id, customer_segment, order_product_id, product_name, shipping_date,
       shipping_mode, total_order_quantity, total_sales, order_size_category, category_id, category_name,
       ship_year, ship_quarter, ship_month, net_sales, net_profit
FROM sales_view_all
