-- Distinct SUSPECTED_FRAUD orders per yyyy-MM month, newest first.
with d as (select order_id,
  strftime(case when regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}')
                then try_cast(substr(order_date, 1, 10) as date) end, '%Y-%m') as order_date
  from retail_orders where order_status = 'SUSPECTED_FRAUD')
select order_date, count(distinct order_id)::bigint as count from d where order_date is not null
group by 1 order by 1 desc
