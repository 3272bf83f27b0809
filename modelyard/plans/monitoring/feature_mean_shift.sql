-- Each day's mean and spread of a feature against the training data.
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
), days as (
    select endpoint_name, ts::date as request_date, feature, count(value) as n, avg(value) as current_mean,
           var_samp(value) as v
    from request_values
    group by all
), baseline as (
    select feature, count(value) as m, avg(value) as baseline_mean, var_samp(value) as w
    from training_values
    group by all
)
select endpoint_name, request_date, feature, n, current_mean, baseline_mean,
       (current_mean - baseline_mean) / nullif(sqrt(v / n + w / m), 0) as z, sqrt(v / nullif(w, 0)) as std_ratio,
       coalesce(abs(z) > 1.96, false) as mean_drift, coalesce(std_ratio >= 2, false) as variance_drift
from days join baseline using (feature)
where n >= 2 and m >= 2
