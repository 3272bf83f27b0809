-- The Kolmogorov-Smirnov test of each hour's values against the training values.
with bodies as (
    select distinct request_id, endpoint_name, ts,
           json_extract(try_cast(request_body as json), '$.features') as features
    from endpoint_requests
    where content_type = 'application/json'
), request_values as (
    select endpoint_name, ts,
           unnest(['age', 'tenure', 'monthly_charges', 'total_charges', 'num_services']) as feature,
           unnest(try_cast(features as double[])) as value
    from bodies
    where json_array_length(features) = 5
      and list_has_all(['UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'], json_type(features, '$[*]'))
), training_values as (
    select unnest(['age', 'tenure', 'monthly_charges', 'total_charges', 'num_services']) as feature,
           unnest([age, tenure, monthly_charges, total, num_services]) as value
    from (select *, try_cast(regexp_extract(total_charges, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) as double) as total
          from subscribers)
), baseline as (
    select distinct feature, value, count(*) over (partition by feature order by value) as through
    from training_values
    where value is not null
), steps as (
    select distinct endpoint_name, date_trunc('hour', ts) as hour_start, feature, value,
           count(*) over (partition by endpoint_name, hour_start, feature) as n,
           count(*) over (partition by endpoint_name, hour_start, feature order by value) as through,
           rank() over (partition by endpoint_name, hour_start, feature order by value) - 1 as below
    from request_values
    where value is not null
), gaps as (
    select endpoint_name, hour_start, s.feature, n, m,
           max(greatest(abs(s.through * m - coalesce(upto.through, 0) * n),
                        abs(s.below * m - coalesce(under.through, 0) * n))) / (n * m) as ks
    from steps s
    join (select feature, max(through) as m from baseline group by feature) sizes on sizes.feature = s.feature
    asof left join baseline upto on upto.feature = s.feature and upto.value <= s.value
    asof left join baseline under on under.feature = s.feature and under.value < s.value
    group by endpoint_name, hour_start, s.feature, n, m
), tails as (
    select *, ks * sqrt(n * m / (n + m)) as scaled from gaps
), sums as (
    select *, 2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * scaled * scaled) for k in range(1, 101)]) as tail
    from tails
)
select * exclude (scaled, tail), case when scaled < 0.2 then 1 when tail < 1e-12 then 0 else tail end as p_value,
       ks > 0.2 or p_value < 0.05 as drifted
from sums
