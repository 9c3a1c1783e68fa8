-- uses: silver_loyalty_rule
-- The loyalty rule dimension without its surrogate keys.
SELECT * REPLACE (try_cast(points_per_100 AS DECIMAL(5, 2)) AS points_per_100)
FROM silver_loyalty_rule
QUALIFY rule_id IS NULL OR load_date = max(load_date) OVER (PARTITION BY rule_id)
