-- Distinct devices and lines per log date and model.
with l as (select value, case when length(value) >= 2 and starts_with(value, '"') and ends_with(value, '"')
                         then substr(value, 2, length(value) - 2) else value end as v from device_log_lines),
f as (select list_transform(string_split(v, ','), lambda x: trim(x, ' ')) as x from l),
t as (select
  case when regexp_matches(x[1], '^\d{4}-\d{2}-\d{2}:\d{2}:\d{2}:\d{2}$')
       then try_cast(substr(x[1], 1, 10) || ' ' || substr(x[1], 12, 8) as timestamp) end as logged_at,
  x[2] as model, x[3] as device_id,
  try_cast(x[4] as integer) as metric_1, try_cast(x[5] as integer) as metric_2, try_cast(x[6] as integer) as metric_3,
  try_cast(x[7] as integer) as metric_4, try_cast(x[8] as integer) as metric_5, try_cast(x[9] as integer) as metric_6,
  case lower(x[10]) when 'true' then true when 'false' then false end as flag,
  x[11] as status_1, x[12] as status_2, try_cast(x[13] as double) as latitude, try_cast(x[14] as double) as longitude
  from f where len(x) = 14),
typed as (select * from t where logged_at is not null and metric_1 is not null and metric_2 is not null
  and metric_3 is not null and metric_4 is not null and metric_5 is not null and metric_6 is not null
  and flag is not null and latitude is not null and longitude is not null)
select cast(logged_at as date) as day, model, count(distinct device_id)::bigint as devices, count(*)::bigint as lines
from typed group by 1, 2
