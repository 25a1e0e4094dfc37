-- Units and exact revenue per category over distinct order items.
with items as (select distinct * from retail_order_items),
per_product as (
  select order_item_product_id as product_id, sum(order_item_quantity) as units,
         sum(cast(order_item_subtotal as decimal(28,10))) as rev
  from items group by 1)
select c.category_id, c.category_name, sum(pp.units)::bigint as units,
       cast(round(coalesce(sum(pp.rev), 0), 2) as double) as revenue
from per_product pp
join retail_products p on p.product_id = pp.product_id
join retail_categories c on c.category_id = p.product_category_id
group by 1, 2
