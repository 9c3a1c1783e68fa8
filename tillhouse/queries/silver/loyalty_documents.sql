-- Every bronze loyalty rule with its fields typed.
SELECT doc ->> 'rule_id' AS given_id, doc ->> 'tier' AS tier,
       CASE WHEN (doc ->> 'points_per_100') SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
            THEN (doc ->> 'points_per_100')::DOUBLE END AS points_per_100,
       json_normalize(doc) ->> 'benefits' AS benefits,
       json_exists(doc, 'rule_id') IS TRUE AS has_id, raw, source_file, load_date
FROM (SELECT *, try_cast(raw AS JSON) AS doc FROM bronze_loyalty_rules)
