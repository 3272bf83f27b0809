-- Each hour's mean and missing values of a feature against the training data.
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
), hours as (
    select endpoint_name, date_trunc('hour', ts) as hour_start, feature, count(value) as n,
           count(*) - count(value) as missing, avg(value) as current_mean
    from request_values
    group by all
), baseline as (
    select feature, avg(value) as mean, stddev_pop(value) as deviation from training_values group by feature
)
select hours.*, (current_mean - mean) * sqrt(n) / nullif(deviation, 0) as z,
       coalesce(abs(z) > 1.96, false) or 20 * missing > n + missing as drifted
from hours left join baseline using (feature)
