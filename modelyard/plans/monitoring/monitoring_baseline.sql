-- Statistics of the numeric features and domains of the categorical ones.
with training_values as (
    select unnest(['age', 'tenure', 'monthly_charges', 'total_charges', 'num_services']) as feature,
           unnest([age, tenure, monthly_charges, total, num_services]) as value
    from (select *, try_cast(regexp_extract(total_charges, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) as double) as total
          from subscribers)
), texts as (
    select unnest(['gender', 'contract', 'internet_service', 'payment_method']) as feature,
           unnest([gender, contract, internet_service, payment_method]) as value
    from subscribers
)
select feature, 'numeric' as kind, count(value) as present, count(value) / count(*) as completeness, avg(value) as mean,
       stddev_pop(value) as std_dev, min(value) as min_value, quantile_cont(value, 0.25) as q1,
       quantile_cont(value, 0.5) as q2, quantile_cont(value, 0.75) as q3, max(value) as max_value
from training_values
group by feature
union all by name
select feature, 'categorical' as kind, count(value) as present, count(value) / count(*) as completeness,
       list_sort(list_distinct(list(value))) as domain
from texts
group by feature
