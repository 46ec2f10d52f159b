SELECT *, CASE
    WHEN geolocation_lat IS NULL OR geolocation_lng IS NULL THEN 'missing'
    WHEN abs(geolocation_lat) > 90 OR abs(geolocation_lng) > 180 THEN 'impossible'
    WHEN geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34 THEN 'valid'
    ELSE 'outside' END AS coordinate_status
FROM stg_geolocation
