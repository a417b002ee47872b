-- Counts of the known order and customer defects.
WITH q AS (
  SELECT quantile_cont(gross_amount, 0.25) AS q1, quantile_cont(gross_amount, 0.75) AS q3 FROM order_lines
), dup AS (
  SELECT coalesce(sum(n - 1), 0) AS repeated FROM (SELECT count(*) AS n FROM order_lines GROUP BY order_id, customer_id, order_date, category, quantity, gross_amount, discount_pct, delivery_days, returned, rating) g
)
SELECT count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE order_id LIKE '%\_DUP' ESCAPE '\')::BIGINT AS dup_suffix_rows,
       (SELECT repeated FROM dup)::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS null_customer_rows,
       count(*) FILTER (WHERE customer_id IS NOT NULL
                        AND customer_id NOT IN (SELECT customer_id FROM customer_profiles))::BIGINT AS unknown_customer_rows,
       count(*) FILTER (WHERE rating IS NULL)::BIGINT AS missing_rating_rows,
       count(*) FILTER (WHERE gross_amount IS NULL)::BIGINT AS null_amount_rows,
       count(*) FILTER (WHERE gross_amount > (SELECT q3 + 1.5 * (q3 - q1) FROM q))::BIGINT AS outlier_amount_rows,
       count(*) FILTER (WHERE order_date > DATE '2025-09-30')::BIGINT AS post_snapshot_rows,
       (SELECT count(*) FILTER (WHERE loyalty_tier IS NULL) FROM customer_profiles)::BIGINT AS customers_missing_loyalty,
       (SELECT count(*) FILTER (WHERE skin_type IS NULL) FROM customer_profiles)::BIGINT AS customers_missing_skin_type
FROM order_lines
