-- Orders, exact revenue and first / last order date per existing customer with orders.
with orders as (select distinct * from retail_orders),
items as (select distinct * from retail_order_items),
tot as (select order_item_order_id as order_id, sum(cast(order_item_subtotal as decimal(28,10))) as rev
        from items group by 1),
o as (select o.order_customer_id as customer_id, t.rev,
        case when regexp_matches(o.order_date, '^\d{4}-\d{2}-\d{2}')
             then try_cast(substr(o.order_date, 1, 10) as date) end as day
      from orders o left join tot t on t.order_id = o.order_id
      where o.order_customer_id in (select customer_id from retail_customers))
select customer_id, count(*)::bigint as orders_count, cast(round(coalesce(sum(rev), 0), 2) as double) as revenue,
       cast(min(day) as varchar) as first_order_date, cast(max(day) as varchar) as last_order_date
from o group by 1
