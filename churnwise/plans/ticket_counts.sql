-- Support tickets per customer over all history.
SELECT customer_id, count(*)::BIGINT AS support_ticket_count
FROM support_tickets
WHERE customer_id IS NOT NULL
GROUP BY customer_id
