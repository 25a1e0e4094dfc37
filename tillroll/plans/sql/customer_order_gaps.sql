-- Days between consecutive distinct order days per existing customer.
with o as (select order_customer_id as customer_id, order_id,
             case when regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}')
                  then try_cast(substr(order_date, 1, 10) as date) end as day
           from retail_orders
           where order_customer_id in (select customer_id from retail_customers)),
d as (select customer_id, day, count(distinct order_id) as n from o where day is not null group by 1, 2),
g as (select *, datediff('day', lag(day) over (partition by customer_id order by day), day) as gap from d)
select customer_id, sum(n)::bigint as orders, count(*)::bigint as order_days,
       cast(min(day) as varchar) as first_order_date, cast(max(day) as varchar) as last_order_date,
       max(gap)::int as max_gap_days,
       case when count(*) > 1 then datediff('day', min(day), max(day)) / (count(*) - 1) end as avg_gap_days
from g group by 1
