-- Products no order item points at.
select product_id, product_name, product_category_id, product_price from retail_products p
where not exists (select 1 from retail_order_items i where i.order_item_product_id = p.product_id)
