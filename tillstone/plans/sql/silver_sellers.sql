SELECT * FROM shop_sellers
