-- uses: merged_promotions latest_sales_header
-- Sales during and before each promotion.
WITH daily AS (
    SELECT transaction_timestamp::DATE AS day, count(*) AS sales, sum(total_amount) AS amount
    FROM latest_sales_header
    GROUP BY ALL
), periods AS (
    SELECT *, (end_date - start_date + 1)::INT AS period_days
    FROM merged_promotions
    WHERE promotion_id IS NOT NULL AND end_date >= start_date
)
SELECT promotion_id, period_days,
       coalesce(sum(sales) FILTER (day >= start_date), 0)::BIGINT AS transactions,
       coalesce(sum(amount) FILTER (day >= start_date), 0) AS revenue,
       coalesce(sum(amount) FILTER (day < start_date), 0) AS prior_revenue
FROM periods LEFT JOIN daily ON day BETWEEN start_date - period_days AND end_date
GROUP BY ALL
