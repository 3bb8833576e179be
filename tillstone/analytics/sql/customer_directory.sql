SELECT name, city, state FROM shop_customers
