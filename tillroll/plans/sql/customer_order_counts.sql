-- Distinct COMPLETE orders of 2014 per existing customer, most first.
with counts as (
  select order_customer_id, count(distinct order_id) as n from retail_orders
  where order_status = 'COMPLETE'
    and year(case when regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}')
                  then try_cast(substr(order_date, 1, 10) as date) end) = 2014
  group by 1)
select c.customer_fname, c.customer_lname, counts.n::bigint as orders_count
from retail_customers c join counts on counts.order_customer_id = c.customer_id
order by counts.n desc, c.customer_id
