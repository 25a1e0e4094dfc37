-- Five best products by rounded revenue (ties by lower id) in every category.
with items as (select distinct * from retail_order_items),
rev as (select order_item_product_id as product_id,
               cast(round(coalesce(sum(cast(order_item_subtotal as decimal(28,10))), 0), 2) as double) as product_revenue
        from items group by 1),
r as (select c.category_id, c.category_name, p.product_id, p.product_name, rev.product_revenue,
             row_number() over (partition by c.category_id order by rev.product_revenue desc, p.product_id) as rank
      from rev join retail_products p on p.product_id = rev.product_id
      join retail_categories c on c.category_id = p.product_category_id)
select category_id, category_name, rank::int as rank, product_id, product_name, product_revenue
from r where rank <= 5
