WITH marked AS (
    SELECT *, row_number() OVER feed = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER feed AS starts
    FROM (SELECT DISTINCT order_id, update_id, exported_at, order_status FROM stg_order_updates)
    WINDOW feed AS (PARTITION BY order_id ORDER BY exported_at, update_id)
), versioned AS (
    SELECT *, (count_if(starts) OVER (PARTITION BY order_id ORDER BY exported_at, update_id))::BIGINT AS version
    FROM marked
)
SELECT order_id, version, order_status, min(exported_at) AS valid_from,
    lead(min(exported_at)) OVER (PARTITION BY order_id ORDER BY version) AS valid_to,
    count(*) AS updates
FROM versioned
GROUP BY order_id, version, order_status
