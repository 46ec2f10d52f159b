SELECT * FROM raw_order_payments WHERE payment_installments >= 1 AND payment_value >= 0
