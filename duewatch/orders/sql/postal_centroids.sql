SELECT geolocation_zip_code_prefix,
       avg(geolocation_lat) FILTER (isfinite(geolocation_lat)) AS geolocation_lat,
       avg(geolocation_lng) FILTER (isfinite(geolocation_lng)) AS geolocation_lng,
       count(*) AS points
FROM geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL
GROUP BY geolocation_zip_code_prefix
