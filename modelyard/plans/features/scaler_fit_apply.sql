-- Standard and min-max scaling by the training rows alone.
with placed as (
    select *, if(row_number() over (order by row_id) <= count(*) over () // 5, 'validation', 'train') as split
    from subscribers
), cells as (
    select row_id, split, unnest(['age', 'tenure', 'monthly_charges', 'num_services']) as feature,
           unnest([age, tenure, monthly_charges, num_services]) as value
    from placed
), learned as (
    select feature, avg(value) as mean, stddev_pop(value) as deviation, min(value) as low, max(value) as high
    from cells
    where split = 'train'
    group by feature
)
select row_id, feature, split, (value - mean) / if(low = high, 1, deviation) as standardised,
       (value - low) / if(low = high, 1, high - low) as minmax
from cells left join learned using (feature)
