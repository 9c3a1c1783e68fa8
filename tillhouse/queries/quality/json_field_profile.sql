-- Documents per feed, top-level field and JSON type.
WITH feeds(entity, doc, load_date, expected) AS (
    SELECT 'promotions', try_cast(raw AS JSON), load_date,
           ['promotion_id', 'promo_name', 'discount_percent', 'start_date', 'end_date']
    FROM bronze_promotions
    UNION ALL
    SELECT 'loyalty_rules', try_cast(raw AS JSON), load_date,
           ['rule_id', 'tier', 'points_per_100', 'benefits']
    FROM bronze_loyalty_rules
), fields AS (
    SELECT *, unnest(list_distinct(list_concat(json_keys(doc), expected))) AS field_name FROM feeds
)
SELECT entity, field_name,
       CASE coalesce(json_type(doc, '$."' || field_name || '"'), 'ABSENT')
            WHEN 'ABSENT' THEN 'missing' WHEN 'NULL' THEN 'json_null' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
            ELSE 'number' END AS json_type,
       count(*) AS documents, min(load_date) AS first_load_date, max(load_date) AS last_load_date
FROM fields
GROUP BY ALL
