SELECT order_id, items_total, paid_total, (paid_total - items_total)::DECIMAL(28, 2) AS difference,
    CASE WHEN payments = 0 THEN 'no_payment' WHEN items = 0 THEN 'no_items'
        WHEN difference > 0.01 THEN 'overpaid' WHEN difference < -0.01 THEN 'underpaid' END AS finding
FROM order_balances
WHERE finding IS NOT NULL
