-- Completed orders of existing customers whose exact item total exceeds 500.
with orders as (select distinct * from retail_orders),
items as (select distinct * from retail_order_items),
tot as (select order_item_order_id as order_id, sum(cast(order_item_subtotal as decimal(28,10))) as rev
        from items group by 1)
select c.customer_fname, c.customer_lname, cast(round(t.rev, 2) as double) as order_revenue
from tot t join orders o on o.order_id = t.order_id
join retail_customers c on c.customer_id = o.order_customer_id
where o.order_status = 'COMPLETE' and t.rev > 500
