-- Values beyond the quartile fences or three deviations from the mean.
with writes as (
    select distinct * from housing_blocks
), cells as (
    from (select write_id, columns(* exclude (write_id, block_id, event_time, ocean_proximity))::double from writes)
    unpivot (observed for column_name in (columns(* exclude (write_id))))
), spreads as (
    select column_name, count(*) as present, avg(observed) as mean, stddev_samp(observed) as deviation,
           quantile_cont(observed, 0.25) as q1, quantile_cont(observed, 0.75) as q3
    from cells
    group by column_name
    having min(observed) < max(observed)
), bounds as (
    select column_name, present, unnest(['iqr', 'stddev']) as method,
           unnest([q1 - 1.5 * (q3 - q1), mean - 3 * deviation]) as lower_bound,
           unnest([q3 + 1.5 * (q3 - q1), mean + 3 * deviation]) as upper_bound
    from spreads
)
select write_id, column_name, method, observed, lower_bound, upper_bound,
       100 * count(*) over (partition by column_name, method) / present as outlier_pct
from cells join bounds using (column_name)
where observed not between lower_bound and upper_bound
