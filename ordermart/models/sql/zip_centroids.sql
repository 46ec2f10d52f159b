WITH observed AS (
    SELECT
        geolocation_zip_code_prefix AS zip_prefix,
        geolocation_lat::DOUBLE AS lat,
        geolocation_lng::DOUBLE AS lng,
        abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180 AS usable,
        lower(trim(geolocation_city, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) AS city,
        upper(trim(geolocation_state, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) AS state
    FROM stg_geolocation
), voted AS (
    SELECT *,
        count(city) OVER (PARTITION BY zip_prefix, city) AS city_votes,
        count(state) OVER (PARTITION BY zip_prefix, state) AS state_votes
    FROM observed
)
SELECT
    zip_prefix,
    count(*) FILTER (usable) AS points,
    median(lat) FILTER (usable) AS lat,
    median(lng) FILTER (usable) AS lng,
    first(city ORDER BY city_votes DESC, city) AS city,
    first(state ORDER BY state_votes DESC, state) AS state
FROM voted
GROUP BY zip_prefix
