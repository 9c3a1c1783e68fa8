-- uses: promotion_documents
-- Per batch, the document of each promotion that starts last.
SELECT DISTINCT ON (load_date, given_id)
       given_id AS promotion_id, promo_name, round(discount_percent) AS discount_percent,
       start_date, end_date, source_file, load_date
FROM promotion_documents
WHERE has_id
ORDER BY start_text DESC NULLS FIRST, source_file DESC, raw DESC
