SELECT * FROM delivery_view
