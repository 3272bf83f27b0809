-- Where a current extract has more gaps than the earlier ones, or values that those never had.
with cells as (
    select extract_date, extract_date < date '2023-10-01' as in_baseline,
           unnest(['age', 'tenure', 'monthly_charges', 'total_charges', 'num_services',
                   'gender', 'contract', 'internet_service', 'payment_method']) as feature,
           unnest([age, tenure, monthly_charges, total, num_services]) as number,
           unnest([null, null, null, null, null, gender, contract, internet_service, payment_method]) as category
    from (select *, try_cast(regexp_extract(total_charges, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) as double) as total
          from subscribers)
), baseline as (
    select feature, avg((number is null and category is null)::int) as gap_share, min(number) as lo, max(number) as hi,
           list_distinct(list(category)) as domain
    from cells
    where in_baseline
    group by feature
), checks as (
    select extract_date, feature, count(*) as row_count, count(*) - count(number) - count(category) as gaps,
           [if(gaps / row_count - max(gap_share) > 0.05, gaps, 0), count(*) filter (number not between lo and hi),
            count(*) filter (not list_contains(coalesce(domain, []), category))] as found
    from cells left join baseline using (feature)
    where not in_baseline
    group by extract_date, feature
)
from (select extract_date, feature, unnest(['missing', 'out_of_range', 'unseen_category']) as violation,
             unnest(found) as offenders, row_count
      from checks)
where offenders > 0
