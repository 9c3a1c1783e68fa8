-- uses: customer_versions
-- The tracked values that differ between each customer version and the one before it.
FROM (
    SELECT n.clean_customer_id, n.start_date AS change_date,
           unnest(['city', 'email', 'loyalty_tier']) AS column_name,
           unnest([o.city, o.email, o.loyalty_tier]) AS old_value,
           unnest([n.city, n.email, n.loyalty_tier]) AS new_value
    FROM customer_versions o
    JOIN customer_versions n
      ON n.clean_customer_id = o.clean_customer_id AND n.start_date = o.end_date
)
WHERE coalesce(old_value, '') <> coalesce(new_value, '')
