-- Days from each customer's last order to the latest order date in the data; 9999 without orders.
WITH o AS (
  SELECT customer_id, max(order_date) AS last_order_date
  FROM order_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
), ids AS (
  SELECT customer_id FROM o
  UNION
  SELECT customer_id FROM support_tickets WHERE customer_id IS NOT NULL
), snap AS (SELECT max(order_date) AS snapshot_date FROM order_lines)
SELECT ids.customer_id, o.last_order_date, snap.snapshot_date,
       coalesce(date_diff('day', o.last_order_date, snap.snapshot_date), 9999)::INTEGER AS recency_days
FROM ids LEFT JOIN o USING (customer_id) CROSS JOIN snap
