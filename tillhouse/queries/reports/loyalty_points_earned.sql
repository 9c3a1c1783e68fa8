-- uses: merged_headers merged_loyalty_rules
-- Spend and points per customer.
WITH rated AS (
    SELECT h.clean_customer_id, total_amount,
           (SELECT max(points_per_100) FROM merged_loyalty_rules
            WHERE upper(trim(tier, ' ')) = v.loyalty_tier) AS rate
    FROM merged_headers h
    JOIN customer_versions v
      ON v.clean_customer_id = h.clean_customer_id AND v.start_date = h.customer_start_date
)
SELECT clean_customer_id, count(*) AS transactions, count(rate) AS rated_transactions,
       coalesce(sum(total_amount), 0) AS spend,
       coalesce(sum(total_amount * rate) * 0.01, 0) AS points
FROM rated
GROUP BY ALL
