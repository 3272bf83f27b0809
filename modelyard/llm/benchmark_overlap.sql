with texts as (
    select doc_id, null as item_id, text from documents union all select null, item_id::varchar, text from benchmark
), split as (
    select row_number() over () as text_no, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) as words
    from texts
), placed as (
    select * exclude (words), len(words) as n_words, unnest(words) as word, generate_subscripts(words, 1) as place
    from split
), ahead as materialized (
    select *, list(word) over (partition by text_no order by place rows between current row and 12 following) as words
    from placed
), phrases as (
    select distinct item_id, words from ahead where doc_id is null and place <= greatest(n_words - 12, 1)
), passages as (
    select doc_id, place, words[:width] as words
    from ahead, (select distinct len(words) as width from phrases)
    where doc_id is not null
), hits as (
    select doc_id, item_id, unnest(range(place, place + len(words))) as hit from passages join phrases using (words)
)
select doc_id, any_value(len(words)) as n_words, count(distinct hit) as n_hit, count(distinct hits.item_id) as n_items,
    sha256(coalesce(string_agg(distinct hits.item_id, ',' order by hits.item_id), '')) as items_sha256,
    n_hit > 0 and 20 * n_hit >= n_words as contaminated
from split left join hits using (doc_id)
where doc_id is not null
group by doc_id
