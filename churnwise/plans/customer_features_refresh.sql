-- Customer features over all delivered rows, and the last day of the latest delivery that changed a customer.
WITH changes AS (
  SELECT customer_id, order_date + delivery_days AS arrived, 1 AS orders, gross_amount, order_date, 0 AS tickets FROM order_lines
  UNION ALL
  SELECT customer_id, ticket_date + floor(resolution_hours / 24)::INTEGER, 0, NULL, NULL, 1 FROM support_tickets
)
SELECT customer_id, sum(orders)::BIGINT AS total_orders, coalesce(sum(gross_amount), 0) AS total_amount,
       coalesce(avg(gross_amount), 0) AS avg_order_value, sum(tickets)::BIGINT AS support_ticket_count,
       max(order_date) AS last_order_date,
       DATE '2025-09-30' + 7 * greatest(0, ceil((max(arrived) - DATE '2025-09-30') / 7))::INTEGER AS last_changed
FROM changes WHERE customer_id IS NOT NULL GROUP BY customer_id
