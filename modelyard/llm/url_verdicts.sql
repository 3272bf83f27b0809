with sites(action, site, prefix) as (
    values ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), patterns(pattern, expression) as (
    values ('^casino^', '(^|[^a-z0-9])casino($|[^a-z0-9])'), ('^porn^', '(^|[^a-z0-9])porn($|[^a-z0-9])'),
        ('/wp-login.php^', '/wp-login\.php($|[^a-z0-9])'), ('/cart/*^add^', '/cart/.*[^a-z0-9]add($|[^a-z0-9])'),
        ('?*sessionid=', '\?.*sessionid=')
), parts as (
    select page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path,
        regexp_extract(coalesce(url, ''), '://([^#]*)', 1) as subject
    from pages
), fitted as (
    select *,
        (select arg_max({'rule': site || prefix, 'action': action}, length(site || prefix)) from sites
            where ends_with('.' || host, '.' || site) and starts_with(path, prefix)) as best,
        (select arg_max(pattern, (length(pattern), pattern)) from patterns
            where regexp_matches(subject, expression, 'is')) as fitting
    from parts
)
select page_id, host, path, best.rule as rule, coalesce(best.action, if(fitting is null, 'allow', 'block')) as verdict,
    if(best.rule is null, fitting, null) as pattern
from fitted
