-- Price statistics per category id, two decimals half to even with thousands separators.
with s as (
  select c.category_id, c.category_name,
         max(cast(p.product_price as decimal(28,10))) as mx, min(cast(p.product_price as decimal(28,10))) as mn,
         avg(cast(p.product_price as decimal(28,10))) as av
  from retail_products p join retail_categories c on c.category_id = p.product_category_id
  group by 1, 2)
select category_name,
       format('{:,.2f}', cast(round_even(mx, 2) as double)) as max_price,
       format('{:,.2f}', cast(round_even(mn, 2) as double)) as min_price,
       format('{:,.2f}', cast(round_even(cast(av as decimal(38,14)), 2) as double)) as avg_price
from s
