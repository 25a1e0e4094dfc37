WITH o AS (SELECT DISTINCT order_customer_id AS c, date_trunc('month', order_date[1:10]::DATE)::DATE AS m FROM retail_orders WHERE order_customer_id IS NOT NULL),
f AS (SELECT c, min(m) AS f FROM o GROUP BY c), s AS (SELECT f, count(*) AS n FROM f GROUP BY f)
SELECT strftime(f, '%Y-%m') AS cohort_month, date_diff('month', f, m)::INT AS months_later, n AS cohort_size, count(*) AS active, count(*) / n AS share
FROM o JOIN f USING (c) JOIN s USING (f) GROUP BY f, m, n
