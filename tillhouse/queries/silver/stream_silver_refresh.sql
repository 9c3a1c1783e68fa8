-- uses: bronze_records silver_records
-- Where the rows of each batch went.
SELECT entity, load_date, rows_read, rows_invalid,
       rows_read - rows_invalid - coalesce(kept, 0) AS rows_superseded,
       coalesce(kept, 0) AS rows_written
FROM (SELECT entity, load_date, count(*) AS rows_read, count(fault) AS rows_invalid
      FROM bronze_records GROUP BY ALL)
NATURAL LEFT JOIN (SELECT entity, load_date, count(*) AS kept FROM silver_records GROUP BY ALL)
