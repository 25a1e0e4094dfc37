-- Customers whose first name starts with 'M' and who have more than five distinct orders.
with counts as (select order_customer_id, count(distinct order_id) as n from retail_orders
                where order_customer_id is not null group by 1)
select c.customer_fname, c.customer_lname, counts.n::bigint as count
from retail_customers c join counts on counts.order_customer_id = c.customer_id
where c.customer_fname like 'M%' and counts.n > 5
order by counts.n desc, c.customer_id
