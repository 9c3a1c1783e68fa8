-- uses: layered_records
-- Rows per file and layer.
SELECT entity, source_file, count(*) FILTER (layer = 'bronze') AS bronze_rows,
       count(*) FILTER (layer = 'silver') AS silver_rows,
       CASE WHEN entity IN ('sales_header', 'line_items')
            THEN count(*) FILTER (layer = 'gold') END AS fact_rows
FROM layered_records
GROUP BY entity, source_file
