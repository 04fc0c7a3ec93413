WITH RECURSIVE named AS (
    SELECT customer_id, lower(trim(city, ' ')) AS city, lower(trim(first_name, ' ')) AS first_name,
           lower(trim(last_name, ' ')) AS name
    FROM dim_customer
), links AS (
    -- Compared by slices, since the built-in edit distance counts bytes rather than letters.
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM named AS a
    JOIN named AS b USING (city, first_name)
    WHERE '' NOT IN (city, first_name, a.name, b.name)
      AND list_bool_or([
          left(a.name, i) = left(b.name, i)
              AND (a.name[i + 2:] IN (b.name[i + 1:], b.name[i + 2:]) OR a.name[i + 1:] = b.name[i + 2:])
          FOR i IN generate_series(0, length(a.name))
      ])
), reached(customer_id, member) AS (
    SELECT customer_id, customer_id FROM dim_customer
    UNION
    SELECT reached.customer_id, links.other FROM reached JOIN links ON links.one = reached.member
)
SELECT customer_id, person_id, count(*) OVER person AS accounts,
       count(DISTINCT source_system) OVER person = 2 AS in_both_companies
FROM (SELECT customer_id, min(member) AS person_id FROM reached GROUP BY ALL)
JOIN dim_customer USING (customer_id)
WINDOW person AS (PARTITION BY person_id)
