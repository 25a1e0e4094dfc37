-- Year, month and day of every order row's leading yyyy-MM-dd date.
with d as (select order_id,
  case when regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}') then try_cast(substr(order_date, 1, 10) as date) end as day
  from retail_orders)
select order_id, year(day)::int as year, month(day)::int as month, day(day)::int as day from d
