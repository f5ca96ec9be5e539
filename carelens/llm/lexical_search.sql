-- The ten best documents for each benchmark item, by rare words that they share.
with doc_terms as (
    select doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') as terms
    from documents
),
sizes as (select doc_id, len(terms)::hugeint as n, terms from doc_terms where len(terms) > 0),
totals as (select count(*)::hugeint as total_docs, sum(n)::hugeint as total_terms from sizes),
item_terms as (
    select distinct item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from benchmark
),
occurrences as (
    select doc_id, n, term, count(*)::hugeint as times
    from (select doc_id, n, unnest(terms) as term from sizes)
    where term in (select term from item_terms)
    group by all
),
weights as (
    select term, floor(1000 * ln((2 * total_docs + 2)::double / (2 * count(*) + 1)))::hugeint as weight
    from occurrences, totals group by term, total_docs
),
parts as (
    select doc_id, term, weight * ((1000000000 * times) // (1000 * times + 8 * (10 + (90 * n * total_docs) // total_terms))) as part
    from occurrences join weights using (term), totals
),
scores as (
    select item_id, doc_id, sum(part)::bigint as score from item_terms join parts using (term) group by all having sum(part) > 0
)
select item_id, row_number() over (partition by item_id order by score desc, doc_id)::int as rank, doc_id, score
from scores
qualify rank <= 10
