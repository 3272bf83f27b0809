-- Each extract's findings by rule and column, with its score and tier.
with typed as (
    select *, try_cast(regexp_extract(total_charges, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) as double) as total
    from subscribers
), numbers as (
    select extract_date, unnest(['age', 'tenure', 'monthly_charges', 'total_charges']) as column_name,
           unnest([age, tenure, monthly_charges, total]) as value,
           unnest([18, 0, 0, 0]) as lowest, unnest([100, 120, 1000, 100000]) as highest
    from typed
), fenced as (
    select *, quantile_cont(value, 0.25) over peers as q1, quantile_cont(value, 0.75) over peers as q3
    from numbers
    window peers as (partition by extract_date, column_name)
), gaps as (
    select extract_date,
           unnest(['customer_id', 'gender', 'churn', 'age', 'tenure', 'monthly_charges', 'total_charges'])
               as column_name,
           unnest([customer_id is null, gender is null, churn is null, age is null, tenure is null,
                   monthly_charges is null, total_charges is null]) as is_missing
    from subscribers
), findings as (
    select extract_date, 'missing' as rule, column_name, 100 * count(*) filter (is_missing) / count(*) as measure
    from gaps group by all
    union all
    select extract_date, 'type', 'total_charges', count(total_charges) - count(total) from typed group by all
    union all
    select extract_date, 'range', column_name, count(*) filter (value not between lowest and highest)
    from numbers group by all
    union all
    select extract_date, 'category', 'gender', count(*) filter (gender not in ('Male', 'Female', 'Other'))
    from subscribers group by all
    union all
    select extract_date, 'category', 'churn', count(*) filter (churn not in ('Yes', 'No')) from subscribers group by all
    union all
    select extract_date, 'outlier', column_name,
           count(*) filter (value not between q1 - 1.5 * (q3 - q1) and q3 + 1.5 * (q3 - q1))
    from fenced group by all
    union all
    select extract_date, 'duplicate', 'customer_id', count(*) - count(distinct [customer_id])
    from subscribers group by all
    union all
    select extract_date, 'duplicate', '*', sum(copies - 1)
    from (select * exclude (row_id), count(*) as copies from subscribers group by all) group by all
), judged as (
    select *, rule != 'duplicate' and measure > if(rule = 'missing', 20, 0) as is_issue from findings
), scored as (
    select *, greatest(0, 100 - 10 * sum(is_issue::int) over (partition by extract_date))::int as score from judged
)
select *, case when score >= 90 then 'excellent' when score >= 70 then 'acceptable' else 'poor' end as tier from scored
