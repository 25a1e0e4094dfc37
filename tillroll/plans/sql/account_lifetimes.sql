-- Kaplan-Meier estimate per state, counting accounts at risk anew for every month of life.
with m as (select state, year(created_at) * 12 + month(created_at) as opened, year(closed_at) * 12 + month(closed_at) as ended from accounts),
a as (select state, coalesce(ended, (select max(greatest(opened, coalesce(ended, opened))) from m)) - opened as age, ended is not null as ended from m),
k as (select * from a where age >= 0),
s as (select state, unnest(range(max(age) + 1)) as month_of_life from k group by state),
r as (select s.state, s.month_of_life, count(*) as at_risk, count(*) filter (k.ended and k.age = s.month_of_life) as closed
      from s join k on k.state is not distinct from s.state and k.age >= s.month_of_life group by 1, 2)
select state, month_of_life::int, at_risk::bigint, closed::bigint,
       product(1 - closed / at_risk) over (partition by state order by month_of_life rows unbounded preceding) from r
