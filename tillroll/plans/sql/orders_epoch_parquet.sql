-- Orders with the date-time as epoch milliseconds (UTC).
select order_id, epoch_ms(try_cast(order_date as timestamp)) as order_date, order_customer_id, order_status
from retail_orders
