-- uses: parsed_lines
-- The refused lines after dollar signs and day-first dates were repaired.
WITH mended AS (
    SELECT entity, source_file, line_text, text, column_name = 'raw' AS is_document,
           [CASE WHEN f SIMILAR TO '(\$ *)?[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
                 THEN ltrim(f, '$ ') END
            FOR f IN text] AS numbers,
           [coalesce(moment[i], CASE WHEN text[i] SIMILAR TO '\d\d-\d\d-\d{4}'
                                     THEN try_strptime(text[i], '%d-%m-%Y') END)
            FOR i IN range(1, 10)] AS moments
    FROM parsed_lines
    WHERE column_name IS NOT NULL
), typed AS (
    SELECT *,
           [try_cast(try_cast(f AS DECIMAL(38, 0)) AS BIGINT) FOR f IN numbers] AS whole,
           CASE entity WHEN 'customers' THEN moments[9] WHEN 'sales_header' THEN moments[4]
           END AS moment,
           CASE entity WHEN 'products' THEN try_cast(numbers[4] AS DECIMAL(10, 2))
                       WHEN 'line_items' THEN try_cast(numbers[5] AS DECIMAL(10, 2))
                       WHEN 'sales_header' THEN try_cast(numbers[5] AS DECIMAL(12, 2))
           END AS money
    FROM mended
), judged AS (
    SELECT *,
           CASE WHEN is_document THEN 'raw'
                WHEN entity = 'customers' AND moment ISNULL THEN 'created_at'
                WHEN entity = 'products' AND money ISNULL THEN 'price'
                WHEN entity = 'sales_header' AND text[4] NOTNULL AND moment ISNULL
                    THEN 'transaction_timestamp'
                WHEN entity = 'sales_header' AND text[5] NOTNULL AND money ISNULL
                    THEN 'total_amount'
                WHEN entity = 'line_items' AND text[1] NOTNULL AND whole[1] ISNULL
                    THEN 'line_item_id'
                WHEN entity = 'line_items' AND text[4] NOTNULL AND whole[4] ISNULL THEN 'quantity'
                WHEN entity = 'line_items' AND text[5] NOTNULL AND money ISNULL THEN 'price'
           END AS column_name
    FROM typed
)
SELECT entity, source_file, line_text, column_name IS NULL AS recovered, column_name,
       CASE WHEN recovered THEN if(entity = 'line_items', whole[1]::TEXT, text[1]) END AS record_id,
       CASE WHEN recovered THEN moment END AS record_time,
       CASE WHEN recovered AND entity = 'line_items' THEN whole[4] END AS quantity,
       CASE WHEN recovered THEN money END AS amount
FROM judged
