-- Top five products by rounded revenue over all categories named 'Accessories'.
with items as (select distinct * from retail_order_items),
rev as (select order_item_product_id as product_id,
               cast(round(coalesce(sum(cast(order_item_subtotal as decimal(28,10))), 0), 2) as double) as product_revenue
        from items group by 1)
select c.category_name, p.product_name, rev.product_revenue
from rev join retail_products p on p.product_id = rev.product_id
join retail_categories c on c.category_id = p.product_category_id
where c.category_name = 'Accessories'
order by rev.product_revenue desc, p.product_id
limit 5
