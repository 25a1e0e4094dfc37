-- Distinct items whose subtotal is null or more than 0.005 from quantity times price in cents.
with items as (select distinct * from retail_order_items),
e as (select *, round(cast(order_item_product_price as decimal(28,10)) * order_item_quantity, 2) as expected
      from items)
select order_item_id, order_item_order_id, order_item_quantity, order_item_product_price, order_item_subtotal,
       cast(expected as double) as expected_subtotal
from e
where order_item_subtotal is null or abs(cast(order_item_subtotal as decimal(28,10)) - expected) > 0.005
