-- uses: routed_lines
-- Status, header and line widths of each landed file.
WITH measured AS (
    SELECT *, CASE WHEN accepted THEN string_split(header, ',') END AS expected FROM routed_lines
), compared AS (
    SELECT *, (len(fields) - len(expected)) * (line_no > 1 AND NOT is_blank)::INT AS surplus
    FROM measured
)
SELECT source_file, entity,
       CASE WHEN entity IS NULL THEN 'unknown_folder'
            WHEN accepted THEN 'accepted' ELSE 'wrong_ending' END AS status,
       count(*) AS line_count,
       bool_and([lower(f) FOR f IN fields] = expected) FILTER (line_no = 1) AS header_matches,
       sum((surplus < 0)::INT)::BIGINT AS short_lines,
       sum((surplus > 0)::INT)::BIGINT AS long_lines
FROM compared
GROUP BY ALL
