-- Why dated lines have no enrollment, by looking through all months of the person.
with months as (select distinct year_month_int from calendar where day = 1),
enrolled as (
  select distinct data_source, payer, plan, person_id, year_month_int
  from member_months join months on year_month_int = try_cast(replace(year_month, '-', '') as int)),
unmatched as (
  select c.data_source, c.payer, c.plan, d.year_month_int as m, c.person_id, coalesce(c.paid_amount, 0) as paid
  from core_medical_claim c join calendar d on d.full_date = coalesce(c.claim_line_start_date, c.claim_start_date)
  where not exists (select 1 from enrolled e where e.data_source = c.data_source and e.person_id = c.person_id and e.year_month_int = d.year_month_int
                    and coalesce(e.payer, '') = coalesce(c.payer, '') and coalesce(e.plan, '') = coalesce(c.plan, ''))),
placed as (
  select *, exists (select 1 from enrolled e where e.person_id = u.person_id and e.year_month_int = u.m) as now,
         exists (select 1 from enrolled e where e.person_id = u.person_id and e.year_month_int < u.m) as earlier,
         exists (select 1 from enrolled e where e.person_id = u.person_id and e.year_month_int > u.m) as later
  from unmatched u)
select data_source, payer, plan, m as year_month_int,
       case when data_source is null then 'no_data_source' when person_id is null then 'no_person' when now then 'other_series'
            when earlier and later then 'gap' when later then 'before_start' when earlier then 'after_end' else 'never_enrolled' end as cause,
       count(*) as lines, count(distinct person_id) as people, sum(paid)::decimal(28,2) as paid
from placed group by all
