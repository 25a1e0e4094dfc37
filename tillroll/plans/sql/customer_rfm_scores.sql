WITH o AS (SELECT DISTINCT order_id, order_customer_id AS customer_id, order_date[1:10]::DATE AS d FROM retail_orders),
i AS (SELECT DISTINCT order_item_id, order_item_order_id AS order_id, order_item_subtotal::DECIMAL(28, 10) AS s FROM retail_order_items),
t AS (SELECT order_id, sum(s) AS s FROM i GROUP BY order_id),
r AS (SELECT customer_id, date_diff('day', max(d), (SELECT max(d) FROM o))::INT AS days_since, count(*) AS orders,
             round(coalesce(sum(s), 0), 2)::DOUBLE AS revenue
      FROM o LEFT JOIN t USING (order_id) WHERE customer_id IN (SELECT customer_id FROM retail_customers) GROUP BY customer_id)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY days_since DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS revenue_score
FROM r
