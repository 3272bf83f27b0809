-- The hours in which a feature was too often missing or outside the training range.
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
    select endpoint_name, date_trunc('hour', ts) as hour_start, feature, count(*) as requests,
           count(*) - count(value) as missing, count(*) filter (value not between lo and hi) as outside
    from request_values
    left join (select feature, min(value) as lo, max(value) as hi from training_values group by feature) using (feature)
    group by all
)
select endpoint_name, hour_start, feature, 'missing' as violation, missing as offenders, requests
from hours where 20 * missing > requests
union all
select endpoint_name, hour_start, feature, 'out_of_range', outside, requests from hours where outside > 0
