-- uses: promotion_documents loyalty_documents silver_promotion silver_loyalty_rule
-- Both document dimensions, without surrogate keys, after a first build and one cleaned batch.
WITH records AS (
    SELECT 'promotions' AS entity, false AS cleaned, given_id AS id, promo_name AS name,
           discount_percent AS number, start_date, end_date, NULL AS benefits,
           source_file, load_date
    FROM promotion_documents
    UNION ALL
    SELECT 'promotions', true, promotion_id, promo_name, discount_percent, start_date, end_date,
           NULL, source_file, load_date
    FROM silver_promotion
    UNION ALL
    SELECT 'loyalty_rules', false, given_id, tier, points_per_100, NULL, NULL, benefits,
           source_file, load_date
    FROM loyalty_documents
    UNION ALL
    SELECT 'loyalty_rules', true, rule_id, tier, points_per_100, NULL, NULL, benefits,
           source_file, load_date
    FROM silver_loyalty_rule
), batches AS (
    FROM records QUALIFY cleaned = (load_date = max(load_date) OVER (PARTITION BY entity))
)
SELECT entity,
       if(id SIMILAR TO 'UNKNOWN_\d+' OR (id IS NULL AND NOT cleaned), 'UNKNOWN', id) AS record_id,
       name, try_cast(number::TEXT AS DECIMAL(5, 2)) AS rate, start_date, end_date, benefits
FROM batches
QUALIFY id IS NULL OR 1 = row_number() OVER (
    PARTITION BY entity, id
    ORDER BY cleaned DESC, start_date DESC NULLS FIRST, source_file DESC, name DESC NULLS LAST,
             number DESC NULLS LAST, end_date DESC NULLS LAST, benefits DESC NULLS LAST)
