-- The latest earlier day on which a product sold, and that day's last price, by an as-of join.
with o as (select distinct order_id, try_cast(substr(order_date, 1, 10) as date) as day from retail_orders),
sold as (select distinct i.order_item_id, i.order_item_product_id as product_id, o.day, i.order_item_product_price as price
         from retail_order_items i join o on o.order_id = i.order_item_order_id),
daily as (select product_id, day, arg_max(price, order_item_id) as price from sold where day is not null group by 1, 2)
select s.order_item_id, s.product_id, s.day, s.price, d.day, d.price
from sold s asof left join daily d on s.product_id = d.product_id and s.day > d.day
