-- uses: silver_promotion
-- The promotion dimension without its surrogate keys.
SELECT * REPLACE (try_cast(discount_percent AS DECIMAL(5, 2)) AS discount_percent)
FROM silver_promotion
QUALIFY promotion_id IS NULL OR load_date = max(load_date) OVER (PARTITION BY promotion_id)
