-- Distinct items whose order or product does not exist.
with items as (select distinct order_item_id, order_item_order_id, order_item_product_id from retail_order_items),
f as (select i.*,
        not exists (select 1 from retail_orders o where o.order_id = i.order_item_order_id) as missing_order,
        not exists (select 1 from retail_products p where p.product_id = i.order_item_product_id) as missing_product
      from items i)
select * from f where missing_order or missing_product
