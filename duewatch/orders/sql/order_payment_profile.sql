SELECT order_id,
       max(payment_installments) AS payment_installments,
       coalesce(sum(payment_value), 0)::DOUBLE AS payment_value,
       count(payment_sequential) AS payment_count,
       coalesce(first(payment_type ORDER BY payment_value DESC NULLS LAST, payment_sequential NULLS LAST,
                                            payment_type NULLS LAST), 'unknown') AS payment_type
FROM order_payments
GROUP BY order_id
