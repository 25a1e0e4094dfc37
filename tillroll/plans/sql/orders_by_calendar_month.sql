-- Distinct orders per month of the year.
with d as (select order_id,
  month(case when regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}') then try_cast(substr(order_date, 1, 10) as date) end) as m
  from retail_orders)
select m::int as month, count(distinct order_id)::bigint as count from d where m is not null group by 1
