with c as (select distinct customer_id from retail_customers)
select distinct order_id, try_cast(substr(trim(order_date, e' \t\r\n'), 1, 10) as date) as order_date, order_customer_id,
       upper(nullif(trim(order_status, e' \t\r\n'), '')) as order_status
from retail_orders left join c on customer_id = order_customer_id
where order_customer_id is null or customer_id is not null
