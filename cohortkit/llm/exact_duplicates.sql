with texts as (
  select doc_id, length(coalesce(text, '')) as n, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) as text_sha256
  from documents
)
select doc_id,
       first_value(doc_id) over copies as keep_id,
       count(*) over (partition by text_sha256) as group_size,
       row_number() over copies = 1 as kept,
       text_sha256
from texts
window copies as (partition by text_sha256 order by n desc, doc_id nulls last)
