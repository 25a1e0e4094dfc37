-- Each category's share of a month's item revenue.
with orders as (select distinct * from retail_orders),
items as (select distinct * from retail_order_items),
r as (select strftime(case when regexp_matches(o.order_date, '^\d{4}-\d{2}-\d{2}')
                           then try_cast(substr(o.order_date, 1, 10) as date) end, '%Y-%m') as month,
             c.category_id, c.category_name,
             coalesce(sum(cast(i.order_item_subtotal as decimal(28,10))), 0) as rev
      from items i
      join orders o on o.order_id = i.order_item_order_id
      join retail_products p on p.product_id = i.order_item_product_id
      join retail_categories c on c.category_id = p.product_category_id
      group by 1, 2, 3)
select month, category_id, category_name, cast(round(rev, 2) as double) as revenue,
       case when sum(rev) over (partition by month) <> 0
            then cast(rev as double) / cast(sum(rev) over (partition by month) as double) end as share
from r
