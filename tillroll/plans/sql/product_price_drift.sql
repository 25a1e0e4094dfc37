-- Items sold at a unit price other than the product's current price, per product.
with items as (select distinct * from retail_order_items),
j as (select i.order_item_product_id as product_id,
             abs(cast(i.order_item_product_price as decimal(28,10)) - cast(p.product_price as decimal(28,10))) as d
      from items i join retail_products p on p.product_id = i.order_item_product_id
      where p.product_price is not null)
select product_id, count(*)::bigint as items, count(*) filter (where d <> 0)::bigint as drifted_items,
       cast(round(max(d), 2) as double) as max_abs_difference
from j group by 1
