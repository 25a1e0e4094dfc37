-- All pairs of log lines of different devices within 0.1 degrees and 60 minutes.
with l as (select case when length(value) >= 2 and starts_with(value, '"') and ends_with(value, '"')
                       then substr(value, 2, length(value) - 2) else value end as v from device_log_lines),
f as (select list_transform(string_split(v, ','), lambda x: trim(x, ' ')) as x from l),
t as (select
  case when regexp_matches(x[1], '^\d{4}-\d{2}-\d{2}:\d{2}:\d{2}:\d{2}$')
       then try_cast(substr(x[1], 1, 10) || ' ' || substr(x[1], 12, 8) as timestamp) end as logged_at,
  x[3] as device, try_cast(x[13] as decimal(20, 10)) as latitude, try_cast(x[14] as decimal(20, 10)) as longitude
  from f where len(x) = 14 and lower(x[10]) in ('true', 'false')
    and list_bool_and(list_transform(x[4:9], lambda m: try_cast(m as integer) is not null))),
p as (select * from t where logged_at is not null and latitude is not null and longitude is not null)
select a.device as device_a, b.device as device_b, count(*)::bigint as meetings, min(greatest(a.logged_at, b.logged_at)) as first_at
from p a join p b on a.device < b.device and b.logged_at between a.logged_at - interval 60 minute and a.logged_at + interval 60 minute
  and abs(a.latitude - b.latitude) <= 0.1 and abs(a.longitude - b.longitude) <= 0.1
group by 1, 2
