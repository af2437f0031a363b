-- One row per request and feature: what the body states, as text or number, and whether that is allowed.
WITH bodies AS (
    SELECT DISTINCT request_id, requested_at, request_body,
           -- DuckDB's parser also takes NaN, infinities and trailing commas, which strict JSON does not.
           CASE WHEN json_valid(request_body) THEN json_type(request_body) = 'OBJECT' ELSE false END
           AND NOT regexp_matches(regexp_replace(request_body, '"([^"\\]|\\.)*"', '""', 'g'),
                                  '(?i)nan|inf|,\s*[\]}]') AS readable
    FROM risk_requests
), stated AS (
    SELECT request_id, key AS feature, type, value ->> '$' AS text
    FROM bodies, json_each(CASE WHEN readable THEN request_body END)
    QUALIFY row_number() OVER (PARTITION BY request_id, key ORDER BY id DESC) = 1
), features (feature, position, is_text, required) AS (
    SELECT name, position, position <= 4, position <= 3
    FROM unnest(['seller_state', 'customer_state', 'product_category_name_english', 'payment_type',
                 'distancia_aprox', 'total_price', 'avg_price', 'total_freight', 'avg_freight', 'item_count',
                 'payment_installments', 'payment_value', 'payment_count', 'approval_time_hours',
                 'purchase_month', 'purchase_dayofweek']) WITH ORDINALITY AS listed (name, position)
)
SELECT request_id, requested_at, readable, feature, position, is_text,
       CASE WHEN is_text THEN stated.text END AS text,
       CASE WHEN NOT is_text AND regexp_full_match(stated.text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
             AND isfinite(try_cast(stated.text AS DOUBLE)) THEN try_cast(stated.text AS DOUBLE) END AS number,
       CASE WHEN coalesce(type, 'NULL') = 'NULL' THEN required
            WHEN is_text THEN type <> 'VARCHAR'
            ELSE number IS NULL END AS fails
FROM (SELECT * FROM bodies, features) LEFT JOIN stated USING (request_id, feature)
