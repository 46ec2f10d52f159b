WITH live AS (
    SELECT order_purchase_at::DATE AS purchased,
        ifnull(order_delivered_customer_at::DATE, DATE 'infinity') AS delivered,
        order_estimated_delivery_at::DATE AS due
    FROM stg_orders
    WHERE ifnull(order_status, '') NOT IN ('CANCELED', 'UNAVAILABLE')
        AND order_purchase_at::DATE IN (SELECT date_day FROM dim_date)
)
SELECT date_day, count(purchased) AS open_orders, count(*) FILTER (due < date_day) AS overdue_orders
FROM dim_date LEFT JOIN live ON purchased <= date_day AND delivered > date_day
WHERE date_day BETWEEN (SELECT min(purchased) FROM live) AND (SELECT max(purchased) FROM live)
GROUP BY date_day
