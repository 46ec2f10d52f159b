SELECT order_purchase_at::DATE AS date_day, count(*) AS orders FROM stg_orders WHERE date_day IS NOT NULL GROUP BY 1
