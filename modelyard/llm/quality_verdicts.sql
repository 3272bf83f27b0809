with texts as (
    select doc_id, coalesce(text, '') as body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') as words from documents
), placed as (
    select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from texts
), triples as (
    select doc_id, place, word || ' ' || lead(word) over in_order || ' ' || lead(word, 2) over in_order as triple
    from placed
    window in_order as (partition by doc_id order by place)
), repeated as (
    from triples where triple is not null qualify count(*) over (partition by doc_id, triple) > 1
), repeats as (
    select doc_id, count(distinct place + step) as repeat_words from repeated, range(3) as steps(step) group by doc_id
), lines as (
    select doc_id, length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) as chars, count(*) - 1 as surplus
    from (select doc_id, unnest(string_split(body, chr(10))) as line from texts)
    group by doc_id, line
), duplicates as (
    select doc_id, sum(surplus) as dup_lines, sum(surplus * chars) as dup_chars from lines where chars > 0 group by doc_id
)
select doc_id, len(words) as n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) as n_symbols, coalesce(dup_lines, 0)::bigint as n_dup_lines,
    coalesce(repeat_words, 0) as n_repeat_words, n_words < 50 or 100 * n_repeat_words > 50 * n_words as base_failed,
    not base_failed and 10 * n_symbols <= n_words and word_chars between 2 * n_words and 15 * n_words
        and 100 * coalesce(dup_chars, 0) <= 30 * word_chars
        and 2 * length(regexp_replace(body, '[\x00-\x40\x5B-\x60\x7B-\x7F]', '', 'g')) >= word_chars
        and 2 * length(regexp_replace(body, '[^A-Z]', '', 'g'))
            <= length(regexp_replace(body, '[\x00-\x40\x5B-\x60\x7B-\x7F]', '', 'g')) as kept
from texts left join repeats using (doc_id) left join duplicates using (doc_id)
