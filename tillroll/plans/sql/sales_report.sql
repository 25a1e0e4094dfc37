with i as (select distinct * from retail_order_items), o as (select distinct order_id, order_date from retail_orders)
select 3 - grouping(y) - grouping(d) - grouping(c) as level, y, d, c, count(distinct order_id) as orders,
       sum(units)::bigint as units, cast(round(coalesce(sum(revenue), 0), 2) as double) as revenue
from (select year(cast(substr(order_date, 1, 10) as date)) as y, category_department_id as d, category_id as c, order_id,
             order_item_quantity as units, cast(order_item_subtotal as decimal(28,10)) as revenue
      from i join o on order_id = order_item_order_id join retail_products on product_id = order_item_product_id
      join retail_categories on category_id = product_category_id)
group by rollup (y, d, c)
