-- uses: routed_lines
-- The data lines of accepted files, each field in every type, and the column that fails first.
WITH texts AS (
    SELECT *, [CASE WHEN f NOT IN ('NULL', 'null', '') THEN f END FOR f IN fields] AS text
    FROM routed_lines
    WHERE accepted AND NOT is_blank AND (ending = '.json' OR line_no > 1)
), forms AS (
    SELECT *,
           [CASE WHEN f SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' THEN f END
            FOR f IN text] AS number,
           [CASE WHEN f SIMILAR TO '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?)?'
                 THEN try_cast(f AS TIMESTAMP) END
            FOR f IN text] AS moment
    FROM texts
), typed AS (
    SELECT *,
           [try_cast(try_cast(f AS DECIMAL(38, 0)) AS BIGINT) FOR f IN number] AS whole,
           [try_cast(f AS DECIMAL(10, 2)) FOR f IN number] AS unit_price,
           [try_cast(f AS DECIMAL(12, 2)) FOR f IN number] AS amount
    FROM forms
)
SELECT *,
       CASE WHEN ending = '.json' AND NOT json_valid(line_text) THEN 'raw'
            WHEN entity = 'customers' AND text[9] NOTNULL AND moment[9] ISNULL THEN 'created_at'
            WHEN entity = 'products' AND text[4] NOTNULL AND unit_price[4] ISNULL THEN 'price'
            WHEN entity = 'sales_header' AND text[4] NOTNULL AND moment[4] ISNULL
                THEN 'transaction_timestamp'
            WHEN entity = 'sales_header' AND text[5] NOTNULL AND amount[5] ISNULL
                THEN 'total_amount'
            WHEN entity = 'line_items' AND text[1] NOTNULL AND whole[1] ISNULL THEN 'line_item_id'
            WHEN entity = 'line_items' AND text[4] NOTNULL AND whole[4] ISNULL THEN 'quantity'
            WHEN entity = 'line_items' AND text[5] NOTNULL AND unit_price[5] ISNULL THEN 'price'
       END AS column_name
FROM typed
