WITH usable AS (
    SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat AS lat, geolocation_lng AS lng
    FROM geolocation
    WHERE geolocation_zip_code_prefix IS NOT NULL AND isfinite(geolocation_lat) AND isfinite(geolocation_lng)
), centres AS (
    SELECT geolocation_zip_code_prefix, median(lat) AS median_lat, median(lng) AS median_lng
    FROM usable
    GROUP BY ALL
)
SELECT geolocation_zip_code_prefix, count(*) AS points, median_lat, median_lng,
       count(*) FILTER (sqrt((lat - median_lat) ** 2 + (lng - median_lng) ** 2) > 1) AS stray_points
FROM usable JOIN centres USING (geolocation_zip_code_prefix)
GROUP BY ALL
