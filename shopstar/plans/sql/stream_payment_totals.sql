SELECT payment_type, count(*) AS payments, sum(payment_value) AS total_value
FROM (SELECT DISTINCT ON (order_id, payment_sequential) * FROM order_payments)
GROUP BY payment_type
