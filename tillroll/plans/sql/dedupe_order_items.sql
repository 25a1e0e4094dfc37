-- One row per order item id.
select distinct * from retail_order_items
