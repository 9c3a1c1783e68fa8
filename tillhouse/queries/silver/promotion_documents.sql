-- Every bronze promotion with its fields typed.
SELECT doc ->> 'promotion_id' AS given_id, doc ->> 'promo_name' AS promo_name,
       CASE WHEN (doc ->> 'discount_percent') SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
            THEN (doc ->> 'discount_percent')::DOUBLE END AS discount_percent,
       CASE WHEN (doc ->> 'start_date') SIMILAR TO ' *\d{4}-\d\d-\d\d *'
            THEN try_cast(doc ->> 'start_date' AS DATE) END AS start_date,
       CASE WHEN (doc ->> 'end_date') SIMILAR TO ' *\d{4}-\d\d-\d\d *'
            THEN try_cast(doc ->> 'end_date' AS DATE) END AS end_date,
       doc ->> 'start_date' AS start_text, json_exists(doc, 'promotion_id') IS TRUE AS has_id,
       raw, source_file, load_date
FROM (SELECT *, try_cast(raw AS JSON) AS doc FROM bronze_promotions)
