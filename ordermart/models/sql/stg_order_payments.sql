SELECT * FROM raw_order_payments WHERE order_id IS NOT NULL AND payment_installments >= 1 AND payment_value >= 0
