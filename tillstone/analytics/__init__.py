"""Analytics queries for orders, revenue, products, sellers, customers and payments.

Unless a query documents otherwise, all order statuses are included, strings are compared exactly, nulls form
their own group, and duplicate keys count once per row, as in a standard join. Revenue is the exact sum of
quantity times purchase price, and is null when no line item has both values.
"""
