-- Customers with orders, orders and item revenue per customer state.
with orders as (select distinct * from retail_orders),
items as (select distinct * from retail_order_items),
tot as (select order_item_order_id as order_id, sum(cast(order_item_subtotal as decimal(28,10))) as rev
        from items group by 1),
po as (select o.order_customer_id, count(*) as orders, sum(t.rev) as rev
       from orders o left join tot t on t.order_id = o.order_id group by 1)
select c.customer_state, count(*)::bigint as customers, sum(po.orders)::bigint as orders,
       cast(round(coalesce(sum(po.rev), 0), 2) as double) as revenue
from po join retail_customers c on c.customer_id = po.order_customer_id
group by 1
