SELECT *, CASE WHEN state = 'Delhi' THEN 'Delhi Customer' ELSE 'Other Customer' END AS customer_label
FROM shop_customers
