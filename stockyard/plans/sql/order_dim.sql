SELECT * FROM order_dim
