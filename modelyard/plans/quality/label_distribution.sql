-- The churn classes overall and within each gender.
with counts as (
    select 'all' as scope, '*' as gender, churn, count(*) as n from subscribers where churn is not null group by churn
    union all
    select 'gender', gender, churn, count(*) from subscribers
    where churn is not null and gender is not null
    group by gender, churn
)
select *, n / sum(n) over classes as share,
       (row_number() over (partition by scope, gender order by n desc, churn))::int as frequency_rank,
       min(n) over classes / max(n) over classes as imbalance_ratio
from counts
window classes as (partition by scope, gender)
