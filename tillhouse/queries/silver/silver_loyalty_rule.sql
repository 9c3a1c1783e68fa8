-- uses: loyalty_documents
-- Per batch, the greatest document of each loyalty rule.
SELECT DISTINCT ON (load_date, given_id)
       given_id AS rule_id, tier, round(points_per_100) AS points_per_100, benefits,
       source_file, load_date
FROM loyalty_documents
WHERE has_id
ORDER BY source_file DESC, raw DESC
