-- Orders, their distinct items and exact item revenue per order month and stored status.
with orders as (select distinct * from retail_orders),
items as (select distinct * from retail_order_items),
tot as (select order_item_order_id as order_id, count(*) as items,
               sum(cast(order_item_subtotal as decimal(28,10))) as rev from items group by 1),
o as (select o.order_id, o.order_status,
        strftime(case when regexp_matches(o.order_date, '^\d{4}-\d{2}-\d{2}')
                      then try_cast(substr(o.order_date, 1, 10) as date) end, '%Y-%m') as month,
        t.items, t.rev
      from orders o left join tot t on t.order_id = o.order_id)
select month, order_status, count(*)::bigint as orders, coalesce(sum(items), 0)::bigint as items,
       cast(round(coalesce(sum(rev), 0), 2) as double) as revenue
from o group by 1, 2
