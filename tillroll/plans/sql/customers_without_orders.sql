-- Customers no order points at.
select customer_id, customer_fname, customer_lname, customer_state from retail_customers c
where not exists (select 1 from retail_orders o where o.order_customer_id = c.customer_id)
