-- Ten equal-width bins per numeric feature.
with training_values as (
    select unnest(['age', 'tenure', 'monthly_charges', 'total_charges', 'num_services']) as feature,
           unnest([age, tenure, monthly_charges, total, num_services]) as value
    from (select *, try_cast(regexp_extract(total_charges, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) as double) as total
          from subscribers)
), ranges as (
    select feature, min(value) as lo, max(value) as hi from training_values where value is not null group by feature
), counts as (
    select feature, if(lo = hi, 0, least(floor(10 * (value - lo) / (hi - lo)), 9))::int as bin_no, count(*) as found
    from training_values join ranges using (feature)
    where value is not null
    group by all
)
select feature, bin_no, lo + bin_no * (hi - lo) / 10 as bin_start, lo + (bin_no + 1) * (hi - lo) / 10 as bin_end,
       coalesce(found, 0) as n,
       sum(n) over (partition by feature order by bin_no) / sum(n) over (partition by feature) as cumulative_share
from (select *, unnest(range(10))::int as bin_no from ranges) left join counts using (feature, bin_no)
