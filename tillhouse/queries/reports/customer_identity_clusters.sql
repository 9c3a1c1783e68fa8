-- uses: silver_customer
-- Each account with the smallest and the number of the accounts that it can reach.
WITH RECURSIVE accounts AS (
    SELECT clean_customer_id AS id, email, regexp_replace(phone, '[^0-9]', '', 'g') AS phone
    FROM silver_customer
    WHERE clean_customer_id <> '000000'
), links AS (
    SELECT a.id, b.id AS other FROM accounts a JOIN accounts b USING (email) WHERE email LIKE '%@%'
    UNION
    SELECT a.id, b.id FROM accounts a JOIN accounts b USING (phone) WHERE length(phone) >= 7
), reach AS (
    SELECT id, id AS other FROM accounts
    UNION
    SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
)
SELECT id AS clean_customer_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY ALL
