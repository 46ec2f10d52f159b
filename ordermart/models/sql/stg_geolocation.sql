SELECT * REPLACE (
    try_cast(geolocation_lat AS DECIMAL(38, 9)) AS geolocation_lat,
    try_cast(geolocation_lng AS DECIMAL(38, 9)) AS geolocation_lng
)
FROM raw_geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL
