-- uses: latest_sales_header
-- Each sale's days before the cutoff. Models learn from positive ages and are tried on the others.
SELECT *, cutoff - transaction_timestamp::DATE AS age,
       load_date - transaction_timestamp::DATE BETWEEN 0 AND 365 AS is_plausible
FROM (SELECT *, (SELECT max(load_date) - 28 FROM bronze_sales_header) AS cutoff
      FROM latest_sales_header)
WHERE transaction_timestamp IS NOT NULL
