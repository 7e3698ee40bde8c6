-- Each logged generated statement, cleaned of white space, a Markdown fence and one
-- trailing ';', with the first rule of the read-only gate that it fails.
with w as (
    select chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) as chars
), c1 as (
    select query_id, trim(coalesce(sql, ''), (select chars from w)) as s from query_log
), c2 as (
    select query_id, case when starts_with(s, '```sql') then substr(s, 7) else s end as s from c1
), c3 as (
    select query_id, case when starts_with(s, '```') then substr(s, 4) else s end as s from c2
), c4 as (
    select query_id, trim(case when ends_with(s, '```') then substr(s, 1, length(s) - 3) else s end,
                          (select chars from w)) as s from c3
), cleaned as (
    select query_id, trim(case when ends_with(s, ';') then substr(s, 1, length(s) - 1) else s end,
                          (select chars from w)) as cleaned_sql from c4
), judged as (
    select query_id, cleaned_sql, lower(cleaned_sql) as s,
           regexp_extract_all(lower(cleaned_sql), '(^|[^a-z0-9_])(from|join)[\t\n\f\r ]+([a-z0-9_."]+)', 3) as names
    from cleaned
)
select query_id, cleaned_sql, reason is null as allowed, reason
from (
    select query_id, cleaned_sql, case
        when s = '' then 'empty'
        when contains(s, ';') then 'semicolon'
        when not (starts_with(s, 'select') or starts_with(s, 'with')) then 'not_select'
        when regexp_matches(s, '(^|[^A-Za-z0-9_])(insert|update|delete|drop|alter|create|truncate|grant|revoke|copy|call|do|execute|prepare|deallocate|vacuum|analyze|refresh|set|show|begin|commit|rollback|lock)($|[^A-Za-z0-9_])') then 'keyword'
        when len(names) = 0 then 'no_table'
        when list_bool_or(list_transform(names, lambda n:
             string_split(trim(n, '"'), '.')[-1] not in ('stations', 'stations_analysis'))) then 'table'
        end as reason
    from judged
)
