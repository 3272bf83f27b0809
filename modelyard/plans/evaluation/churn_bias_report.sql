-- The bias metrics between women (a) and everyone else (d).
with cases as (
    select contract, gender = 'Female' as is_a, churn = 'Yes' as is_yes
    from subscribers
    where churn in ('Yes', 'No') and gender is not null
), strata as (
    select count(*) as size, coalesce(avg((not is_a)::int) filter (not is_yes), 0)
                                 - coalesce(avg((not is_a)::int) filter (is_yes), 0) as disparity
    from cases
    group by contract
), totals as (
    select count(*) filter (is_a) as na, count(*) filter (not is_a) as nd,
           count(*) filter (is_a and is_yes) as ya, count(*) filter (not is_a and is_yes) as yd,
           ya / nullif(na, 0) as qa, yd / nullif(nd, 0) as qd
    from cases
), classes as (
    select unnest([qa, 1 - qa]) as pa, unnest([qd, 1 - qd]) as pd from totals
), distances as (
    select sum(if(pa = 0, 0 * pd, pa * ln(pa / pd))) as kl, sum(if(pd = 0, 0 * pa, pd * ln(pd / pa))) as kl_back,
           sum(if(pa = 0, 0, pa * ln(2 * pa / (pa + pd))) + if(pd = 0, 0, pd * ln(2 * pd / (pa + pd)))) / 2 as js,
           sqrt(sum((pa - pd) ** 2)) as lp, sum(abs(pa - pd)) / 2 as tvd, max(abs(pa - pd)) as ks
    from classes
), metrics as (
    select unnest(['ci', 'ci_ratio', 'dpl', 'kl', 'kl_symmetric', 'js', 'lp', 'tvd', 'ks', 'cddl']) as metric,
           unnest([(na - nd) / (na + nd), ya / yd, qa - qd, kl, (kl + kl_back) / 2, js, lp, tvd, ks,
                   (select sum(size * disparity) / sum(size) from strata)]) as value
    from totals positional join distances
)
select metric, if(isfinite(value), value, null) as metric_value,
       if(metric in ('dpl', 'kl', 'js', 'ks'), abs(metric_value) > 0.1, null) as unfair
from metrics
