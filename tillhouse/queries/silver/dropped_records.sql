-- uses: bronze_records silver_records
-- The bronze rows that are not in silver, and why.
SELECT entity, source_file, load_date, record_id, coalesce(fault, 'superseded') AS reason
FROM (FROM bronze_records EXCEPT ALL SELECT *, NULL FROM silver_records)
