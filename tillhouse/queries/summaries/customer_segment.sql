-- uses: silver_customer
-- Customer records per tier.
SELECT loyalty_tier, count(*) AS total_customers FROM silver_customer GROUP BY ALL
