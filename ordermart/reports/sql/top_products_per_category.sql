SELECT category, row_number() OVER (PARTITION BY category ORDER BY sum(item_price) DESC, product_id) AS product_rank,
    product_id, sum(item_price)::DECIMAL(28, 2) AS revenue, count(*) AS items
FROM star_rows
WHERE product_id IS NOT NULL
GROUP BY category, product_id
QUALIFY product_rank <= 10
