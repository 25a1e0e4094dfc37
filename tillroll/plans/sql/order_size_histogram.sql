-- Number of orders per distinct-item count.
with per_order as (select order_item_order_id, count(distinct order_item_id) as n
                   from retail_order_items group by 1)
select n::bigint as items_per_order, count(*)::bigint as orders from per_order group by 1
