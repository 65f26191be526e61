-- Each person with claims, looked up in enrollment under the same and under other blank spellings.
with months as (select distinct year_month_int from calendar where day = 1),
enrolled as (
  select data_source, payer, plan, person_id, year_month_int
  from member_months join months on year_month_int = try_cast(replace(year_month, '-', '') as int)),
people as (
  select distinct data_source, payer, plan, year_month_int, person_id
  from core_medical_claim join calendar on full_date = coalesce(claim_line_start_date, claim_start_date) where person_id is not null),
found as (
  select p.*,
    exists (select 1 from enrolled e where e.data_source = p.data_source and e.person_id = p.person_id and e.year_month_int = p.year_month_int
            and e.payer is not distinct from p.payer and e.plan is not distinct from p.plan) as same,
    exists (select 1 from enrolled e where e.data_source = p.data_source and e.person_id = p.person_id and e.year_month_int = p.year_month_int
            and coalesce(e.payer, '') = coalesce(p.payer, '') and coalesce(e.plan, '') = coalesce(p.plan, '')
            and (e.payer is distinct from p.payer or e.plan is distinct from p.plan)) as other
  from people p)
select data_source, payer, plan, year_month_int, count(*) as people_with_claims,
       count(*) filter (same and not other) as same_spelling_only, count(*) filter (other and not same) as other_spelling_only,
       count(*) filter (same and other) as both_spellings, count(*) filter (not same and not other) as not_enrolled
from found group by data_source, payer, plan, year_month_int
