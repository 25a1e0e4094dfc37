-- Every distinct item of an existing order with its order, customer, product and category.
with orders as (select distinct * from retail_orders),
items as (select distinct * from retail_order_items),
o as (select order_id, order_status, order_customer_id,
        case when regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}')
             then try_cast(substr(order_date, 1, 10) as date) end as order_date
      from orders)
select i.order_item_id, o.order_id, o.order_date, strftime(o.order_date, '%Y-%m') as order_month, o.order_status,
       c.customer_id, c.customer_state, p.product_id, p.product_name, cat.category_id, cat.category_name,
       i.order_item_quantity as quantity, i.order_item_product_price as product_price,
       i.order_item_subtotal as subtotal
from items i join o on o.order_id = i.order_item_order_id
left join retail_customers c on c.customer_id = o.order_customer_id
left join retail_products p on p.product_id = i.order_item_product_id
left join retail_categories cat on cat.category_id = p.product_category_id
