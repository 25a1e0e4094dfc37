-- Distinct orders per stored status.
select order_status, count(distinct order_id)::bigint as count from retail_orders group by 1
