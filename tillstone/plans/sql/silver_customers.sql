SELECT *, string_split(email, '@')[2] AS email_domain, year(registration_date)::INT AS registration_year
FROM shop_customers
