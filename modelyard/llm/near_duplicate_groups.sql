with recursive words as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) as words
    from documents
), placed as (
    select doc_id, len(words) as n_words, unnest(words) as word, generate_subscripts(words, 1) as place from words
), shingles as materialized (
    select distinct doc_id, concat_ws(' ', word, lead(word) over in_order, lead(word, 2) over in_order) as shingle
    from placed
    window in_order as (partition by doc_id order by place)
    qualify place <= greatest(n_words - 2, 1)
), sizes as (
    select doc_id, count(shingle) as n_shingles from documents left join shingles using (doc_id) group by doc_id
), shared as (
    select one.doc_id as source, other.doc_id as target, count(*) as shingles
    from shingles as one join shingles as other using (shingle)
    group by all
), links as materialized (
    select source, target
    from shared join sizes as one on one.doc_id = source join sizes as other on other.doc_id = target
    where 100 * shingles >= 90 * (one.n_shingles + other.n_shingles - shingles)
), reached(doc_id, origin) as (
    select doc_id, doc_id from documents
    union
    select target, origin from reached join links on source = doc_id where origin < target
)
select doc_id, n_shingles, min(origin) as component_id from reached join sizes using (doc_id) group by all
