-- uses: complete_requests
SELECT date_trunc('hour', requested_at)::TIMESTAMP AS hour_start,
       count(DISTINCT request_id) AS requests,
       count(*) - count(DISTINCT request_id) AS repeated_rows,
       count(DISTINCT request_id) FILTER (distance_source IS NULL) AS invalid_requests,
       count(DISTINCT request_id) FILTER (distance_source = 'baseline') AS unknown_route_requests
FROM risk_requests LEFT JOIN complete_requests USING (request_id)
GROUP BY ALL
