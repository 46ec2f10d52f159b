SELECT (floor(km / 100) * 100)::BIGINT AS band_km, count(*) AS items, avg(km) AS mean_km,
    avg(item_freight_value) AS mean_freight, avg(is_delivery_delayed) AS late_rate
FROM (
    SELECT item_freight_value, is_delivery_delayed,
        2 * 6371 * asin(sqrt(
            sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2
        )) AS km
    FROM line_facts
    LEFT JOIN seller_places USING (seller_id)
    LEFT JOIN zip_centroids a ON a.zip_prefix = seller_zip_code_prefix
    LEFT JOIN zip_centroids b ON b.zip_prefix = customer_zip_code_prefix
)
GROUP BY 1
