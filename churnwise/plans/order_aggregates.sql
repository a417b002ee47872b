-- Per-customer order count, spend, mean order value and last order date over all history.
SELECT customer_id,
       count(*)::BIGINT AS total_orders,
       coalesce(sum(gross_amount), 0.0) AS total_amount,
       coalesce(avg(gross_amount), 0.0) AS avg_order_value,
       max(order_date) AS last_order_date
FROM order_lines
WHERE customer_id IS NOT NULL
GROUP BY customer_id
