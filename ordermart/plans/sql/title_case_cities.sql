SELECT 'customer' AS party, customer_id AS party_id, customer_city AS raw_city, title AS city
FROM data_customers LEFT JOIN city_titles t ON t.city = customer_city
UNION ALL
SELECT 'seller', seller_id, seller_city, title
FROM data_sellers LEFT JOIN city_titles t ON t.city = seller_city
