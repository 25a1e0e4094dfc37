-- One order-to-SKU line per order, SKUs in item id order.
with items as (select distinct * from retail_order_items)
select order_item_order_id as order_id,
       cast(order_item_order_id as varchar) || ' ' ||
       string_agg('sku' || cast(order_item_product_id as varchar), ':' order by order_item_id) as value
from items group by 1
