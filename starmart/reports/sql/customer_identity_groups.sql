WITH RECURSIVE filings AS (
    SELECT DISTINCT $strip(customer_id) AS account, nullif($strip(customer_unique_id), '') AS person
    FROM raw_customers WHERE $strip(customer_id) <> ''
), links AS (
    SELECT DISTINCT a.person, b.person AS other FROM filings a JOIN filings b USING (account)
), reach AS (
    SELECT person, min(account) AS account FROM filings WHERE person IS NOT NULL GROUP BY person
    UNION SELECT other, account FROM reach JOIN links USING (person)
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT f.account AS customer_id, coalesce(min(r.account), f.account) AS group_id
      FROM filings f LEFT JOIN reach r USING (person) GROUP BY f.account)
