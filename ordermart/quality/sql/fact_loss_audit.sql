WITH lines AS (
    SELECT
        price,
        ifnull(order_id IS NOT NULL AND order_item_id IS NOT NULL AND price >= 0 AND freight_value >= 0, false) AS kept,
        EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = line.order_id) AS has_order,
        (SELECT count(*) FROM stg_orders o JOIN stg_customers USING (customer_id) WHERE o.order_id = line.order_id)
            AS made
    FROM raw_order_items line
)
SELECT
    CASE WHEN NOT kept THEN 'rejected' WHEN NOT has_order THEN 'no_order' WHEN made = 0 THEN 'no_customer'
        WHEN made = 1 THEN 'single' ELSE 'multiplied' END AS outcome,
    count(*) AS item_rows,
    sum(if(kept, made, 0))::BIGINT AS fact_rows,
    ifnull(sum(price), 0)::DECIMAL(28, 2) AS price_total
FROM lines
GROUP BY outcome
