WITH cust AS (
    SELECT customer_id AS entity_id, attribute, value
    FROM (SELECT customer_id, customer_fname, customer_lname, customer_segment, customer_city, customer_state,
                 customer_county, customer_zipcode, customer_category FROM customer_dim)
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (customer_fname, customer_lname, customer_segment, customer_city,
                                                    customer_state, customer_county, customer_zipcode, customer_category))
),
prod AS (
    SELECT product_id AS entity_id, attribute, value
    FROM (SELECT product_id, product_name, CAST(department_id AS VARCHAR) AS department_id, department_name,
                 CAST(category_id AS VARCHAR) AS category_id, category_name, product_priority FROM product_dim)
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (product_name, department_id, department_name, category_id,
                                                    category_name, product_priority))
)
SELECT 'customer_dim' AS table_name, entity_id, attribute,
       CAST(count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS values_seen
FROM cust GROUP BY entity_id, attribute
HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) >= 2
UNION ALL
SELECT 'product_dim', entity_id, attribute,
       CAST(count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS BIGINT)
FROM prod GROUP BY entity_id, attribute
HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) >= 2
