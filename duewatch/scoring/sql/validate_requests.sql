-- uses: request_fields
SELECT request_id, NOT bool_or(fails) AS is_valid,
       CASE WHEN readable THEN coalesce(string_agg(feature, ',' ORDER BY feature) FILTER (fails), '')
            ELSE 'body' END AS errors
FROM request_fields
GROUP BY request_id, readable
