-- Brute force: each prefix is measured against the list of all sellers.
SELECT zip_prefix, customers, list_min(distances) AS nearest_km,
    ifnull(len(list_filter(distances, lambda km: km <= 50)), 0) AS sellers_within_50km
FROM (
    SELECT zip_prefix, customers, list_transform(sellers, lambda s: 2 * 6371 * asin(sqrt(
        sin(radians(s.north - lat) / 2) ^ 2
        + cos(radians(lat)) * cos(radians(s.north)) * sin(radians(s.east - lng) / 2) ^ 2
    ))) AS distances
    FROM (
        SELECT zip_prefix, lat, lng, count(DISTINCT customer_unique_id) AS customers, (
            SELECT list({'north': c.lat, 'east': c.lng})
            FROM seller_places JOIN zip_centroids c ON c.zip_prefix = seller_zip_code_prefix
            WHERE c.points > 0
        ) AS sellers
        FROM stg_customers JOIN zip_centroids ON zip_prefix = customer_zip_code_prefix
        WHERE points > 0
        GROUP BY zip_prefix, lat, lng
    )
)
