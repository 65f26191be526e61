-- Raw against curated medical lines, by a full join of line identities.
with months as (select full_date, year_month_int from calendar),
raw as (
  select data_source, payer, plan, year_month_int, claim_id, claim_line_number, coalesce(paid_amount, 0) as paid
  from medical_claim left join months on full_date = coalesce(claim_line_start_date, claim_start_date)),
core as (
  select data_source, payer, plan, year_month_int, claim_id, claim_line_number, coalesce(paid_amount, 0) as paid
  from core_medical_claim left join months on full_date = coalesce(claim_line_start_date, claim_start_date)),
raw_ids as (
  select data_source, payer, plan, year_month_int, claim_id, if(claim_id is null, null, claim_line_number) as line,
         count(*) as lines, sum(paid) as paid, list_sort(list_distinct(list(paid))) as amounts
  from raw group by all),
core_ids as (
  select data_source, payer, plan, year_month_int, claim_id, if(claim_id is null, null, claim_line_number) as line,
         count(*) as lines, sum(paid) as paid, list_sort(list_distinct(list(paid))) as amounts
  from core group by all),
matched as (
  select coalesce(r.data_source, c.data_source) as data_source, coalesce(r.payer, c.payer) as payer, coalesce(r.plan, c.plan) as plan,
         coalesce(r.year_month_int, c.year_month_int) as year_month_int,
         case when coalesce(r.claim_id, c.claim_id) is null then 'no_claim_id' when c.lines is null then 'raw_only'
              when r.lines is null then 'core_only' else 'both' end as status,
         r.amounts is distinct from c.amounts as changed, r.lines as raw_lines, c.lines as core_lines, r.paid as raw_paid, c.paid as core_paid
  from raw_ids r full join core_ids c on r.data_source is not distinct from c.data_source and r.payer is not distinct from c.payer
   and r.plan is not distinct from c.plan and r.year_month_int is not distinct from c.year_month_int
   and r.claim_id is not distinct from c.claim_id and r.line is not distinct from c.line)
select data_source, payer, plan, year_month_int, status,
       if(status = 'no_claim_id', null, count(*)) as line_ids,
       count(*) filter (status = 'both' and changed) as changed_ids,
       coalesce(sum(raw_lines), 0)::bigint as raw_lines, coalesce(sum(core_lines), 0)::bigint as core_lines,
       coalesce(sum(raw_paid), 0)::decimal(28,2) as raw_paid, coalesce(sum(core_paid), 0)::decimal(28,2) as core_paid
from matched group by data_source, payer, plan, year_month_int, status
