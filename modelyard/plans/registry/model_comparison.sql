-- Each package's metrics beside those of its predecessor.
with by_split as (
    select *, try_cast(metrics_json as json) as document, unnest(['training', 'validation', 'test']) as split
    from model_packages
), by_metric as (
    select *, unnest(['rmse', 'mae', 'r2']) as metric from by_split
), measured as (
    select *,
           try_cast(json_extract(document, '$.metrics.' || split || '.' || metric)::varchar as double) as metric_value
    from by_metric
)
select package_id, split, metric, model_group, metric_value, lag(package_id) over history as previous_package_id,
       lag(metric_value) over history as previous_value,
       if(metric = 'r2', metric_value > previous_value, metric_value < previous_value) as improved
from measured
window history as (partition by model_group, split, metric order by created_at, package_id)
qualify metric_value is not null
