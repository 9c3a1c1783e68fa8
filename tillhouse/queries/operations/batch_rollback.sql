-- uses: layered_records
-- Per table, its rows and those of them that come from a withdrawn file.
WITH facts AS (SELECT ['sales_header', 'line_items'] AS entities),
tables AS (
    SELECT 'gold' AS layer, unnest(entities) AS entity FROM facts
    UNION ALL
    SELECT layer,
           unnest(entities || ['customers', 'products', 'stores', 'promotions', 'loyalty_rules'])
    FROM (SELECT unnest(['bronze', 'silver']) AS layer, entities FROM facts)
)
SELECT layer, entity, count(source_file) AS rows_before,
       count(*) FILTER (is_withdrawn) AS rows_removed, rows_before - rows_removed AS rows_after
FROM tables
LEFT JOIN (SELECT *, source_file IN (SELECT source_file FROM rollback_requests) AS is_withdrawn
           FROM layered_records) USING (layer, entity)
GROUP BY layer, entity
