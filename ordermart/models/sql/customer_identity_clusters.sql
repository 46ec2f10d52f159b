WITH RECURSIVE links AS (
    SELECT DISTINCT a.customer_unique_id AS person, b.customer_unique_id AS other
    FROM stg_customers a JOIN stg_customers b USING (customer_id)
), reach AS (
    SELECT person, other FROM links
    UNION
    SELECT reach.person, links.other FROM reach JOIN links ON links.person = reach.other
)
SELECT person AS customer_unique_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY person
