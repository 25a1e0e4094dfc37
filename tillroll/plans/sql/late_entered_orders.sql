-- Orders dated before the latest date among all orders with a smaller id.
with o as (select distinct order_id,
             case when regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}')
                  then try_cast(substr(order_date, 1, 10) as date) end as day
           from retail_orders),
w as (select order_id, day,
        max(day) over (order by order_id rows between unbounded preceding and 1 preceding) as prev
      from o)
select order_id, cast(day as varchar) as order_date, datediff('day', day, prev)::int as days_back
from w where day < prev
