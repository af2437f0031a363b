-- uses: order_master
SELECT feature, value, entrego_tarde
FROM (
    SELECT entrego_tarde,
           COLUMNS(['distancia_aprox', 'total_price', 'avg_price', 'total_freight', 'avg_freight', 'item_count',
                    'payment_installments', 'payment_value', 'payment_count', 'approval_time_hours',
                    'purchase_month', 'purchase_dayofweek'])::DOUBLE
    FROM order_master
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (entrego_tarde))))
