SELECT
    geolocation_lat, try_cast(geolocation_lat AS DECIMAL(38, 9)) AS cleaned_geolocation_lat,
    geolocation_lng, try_cast(geolocation_lng AS DECIMAL(38, 9)) AS cleaned_geolocation_lng
FROM raw_geolocation
