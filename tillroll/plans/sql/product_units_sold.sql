-- Units, distinct orders and exact revenue per product id found in order items.
with items as (select distinct * from retail_order_items)
select order_item_product_id as product_id, sum(order_item_quantity)::bigint as units,
       count(distinct order_item_order_id)::bigint as orders,
       cast(round(coalesce(sum(cast(order_item_subtotal as decimal(28,10))), 0), 2) as double) as revenue
from items group by 1
