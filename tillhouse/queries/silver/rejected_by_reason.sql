-- uses: dropped_records
-- Dropped rows and their files per entity and reason.
SELECT entity, reason, count(*) AS rejected_rows, count(DISTINCT source_file) AS source_files,
       min(load_date) AS first_load_date, max(load_date) AS last_load_date
FROM dropped_records
GROUP BY ALL
