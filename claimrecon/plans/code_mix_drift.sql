-- Shares of every code in a month and in the twelve months before it, as two full lists.
with medical as (
  unpivot (select data_source, year * 12 + month as i, drg_code, revenue_center_code, hcpcs_code, diagnosis_code_1, diagnosis_code_2, diagnosis_code_3,
                  procedure_code_1, procedure_code_2, procedure_code_3, discharge_disposition_code, admit_source_code, admit_type_code, bill_type_code,
                  place_of_service_code, rendering_npi, billing_npi, facility_npi
           from medical_claim join calendar on full_date = coalesce(claim_line_start_date, claim_start_date))
  on columns(* exclude (data_source, i)) into name field_name value code),
observed as (
  select data_source, i, field_name, code from medical where code <> ''
  union all select data_source, year * 12 + month, 'ndc_code', ndc_code
  from pharmacy_claim join calendar on full_date = coalesce(dispensing_date, pharmacy_claim.paid_date) where ndc_code <> ''),
counts as (select coalesce('=' || data_source, '') as feed, field_name, i, code, count(*) as n from observed group by all),
present as (select feed, field_name, i, sum(n) as total from counts group by all),
earlier as (
  select p.feed, p.field_name, p.i, c.code, sum(c.n) as n from present p join counts c on c.feed = p.feed and c.field_name = p.field_name and c.i between p.i - 12 and p.i - 1
  group by all),
baseline as (select feed, field_name, i, sum(n) as total from earlier group by all),
shares as (
  select feed, field_name, i, code, sum(a) as a, sum(b) as b
  from (select feed, field_name, i, code, n as a, 0 as b from counts union all select feed, field_name, i, code, 0, n from earlier) group by all)
select if(feed = '', null, feed[2:]) as data_source, field_name, ((i - 1) // 12 * 100 + (i - 1) % 12 + 1)::int as year_month_int,
       any_value(p.total)::bigint as observations, any_value(b.total)::bigint as baseline_observations,
       sum(abs(s.a / p.total - s.b / b.total)) / 2 as drift, coalesce(sum(s.a / p.total) filter (s.b = 0), 0) as new_code_share
from shares s join present p using (feed, field_name, i) join baseline b using (feed, field_name, i)
group by feed, field_name, i
