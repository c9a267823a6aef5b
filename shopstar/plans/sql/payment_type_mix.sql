-- star
SELECT payment_type,
       count(*) AS payments,
       count(DISTINCT order_id) AS orders,
       CAST(sum(payment_value) AS DECIMAL(20, 2)) AS total_value,
       avg(payment_installments) AS avg_installments
FROM f_payments
GROUP BY payment_type
