-- star
SELECT order_id, order_item_id, product_id, seller_id, price
FROM ranked_items
WHERE rn = 1 AND (product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
