-- Pearson's test per feature. The tail is the finite series that holds for whole degrees of freedom.
with cells as (
    select extract_date < date '2023-10-01' as in_baseline,
           unnest(['gender', 'contract', 'internet_service', 'payment_method']) as feature,
           unnest([gender, contract, internet_service, payment_method]) as category
    from subscribers
), counts as (
    select feature, category, count(*) filter (in_baseline) as baseline_rows,
           count(*) filter (not in_baseline) as current_rows
    from cells
    where category is not null
    group by all
), totals as (
    select *, sum(baseline_rows) over (partition by feature) as baseline_n,
           sum(current_rows) over (partition by feature) as current_n
    from counts
), expected as (
    select *, (baseline_rows + current_rows) / (baseline_n + current_n) as pooled,
           nullif(pooled * baseline_n, 0) as in_baseline, nullif(pooled * current_n, 0) as in_current
    from totals
), tests as (
    select feature, baseline_n, current_n,
           if(count(*) > 1, sum((baseline_rows - in_baseline) ** 2 / in_baseline
                                + (current_rows - in_current) ** 2 / in_current), null) as statistic,
           if(statistic is null, null, count(*) - 1)::int as dof, greatest(statistic / 2, 1e-300) as x
    from expected
    group by feature, baseline_n, current_n
), tails as (
    -- An odd number of degrees starts from the tail for one, here integrated by the midpoint rule.
    select *, dof % 2 * list_avg([exp(-x / sin((i + 0.5) * pi() / 40000) ** 2) for i in range(20000)])
              + coalesce(list_sum([exp((j + dof % 2 / 2) * ln(x) - x - lgamma(j + dof % 2 / 2 + 1))
                                   for j in range(dof // 2)]), 0) as tail
    from tests
)
select feature, coalesce(baseline_n, 0)::bigint as baseline_n, coalesce(current_n, 0)::bigint as current_n,
       statistic, dof, if(tail < 1e-12, 0, tail) as p_value, coalesce(tail < 0.05, false) as drifted
from (select unnest(['gender', 'contract', 'internet_service', 'payment_method']) as feature)
left join tails using (feature)
