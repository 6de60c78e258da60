"""The cleaning rules once more, as DuckDB SQL, for reference queries in tests.

Each report module keeps a ``*_SQL`` constant beside its Spark code that states
the same result in plain SQL over the raw tables (registered as views under
their table names). The SQL uses DuckDB's own machinery (``try_strptime``, RE2
patterns, list lambdas) rather than mirroring the Spark expressions, so the
two implementations check each other. :data:`PRELUDE` defines the shared
common table expressions: rejected and valid workbooks and the five cleaned
tables (``clean_*`` for valid workbooks, ``*_all`` for every workbook).
"""

from __future__ import annotations

_SPACE = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def number(x: str) -> str:
    t = strip(x)
    v = (f"CASE WHEN regexp_full_match({t}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?') "
         f"THEN TRY_CAST({t} AS DOUBLE) END")
    return f"(CASE WHEN isfinite({v}) THEN {v} END)"


def count(x: str) -> str:
    return f"TRY_CAST(trunc({number(x)}) AS BIGINT)"


def percent(x: str, flag: str) -> str:
    return (f"(CASE WHEN {x} IS NULL THEN NULL WHEN {flag} THEN {number(x)} "
            f"ELSE {number(f'replace({x}, {chr(39)}%{chr(39)}, {chr(39)}{chr(39)})')} / 100.0 END)")


def money(x: str) -> str:
    return number(f"regexp_replace({x}, '[^0-9.\\-]', '', 'g')")


def date(x: str) -> str:
    t = strip(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}(:\\d{{2}})?)?') "
        f"THEN coalesce(try_strptime({t}, '%Y-%m-%d %H:%M:%S'), try_strptime({t}, '%Y-%m-%d %H:%M'), "
        f"try_strptime({t}, '%Y-%m-%d')) "
        f"WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
        f"THEN coalesce(try_strptime({t}, '%m/%d/%Y'), try_strptime({t}, '%d/%m/%Y')) "
        f"WHEN regexp_full_match({t}, '[A-Za-z]{{3}} \\d{{1,2}}, \\d{{4}}') THEN try_strptime({t}, '%b %d, %Y') "
        f"WHEN regexp_full_match({t}, '\\d{{1,2}} [A-Za-z]{{3}} \\d{{4}}') THEN try_strptime({t}, '%d %b %Y') "
        f"END)"
    )


def month(x: str) -> str:
    t = strip(x)
    sept = f"regexp_replace({t}, '^(?i)sept ', 'Sep ')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[A-Za-z]+ \\d{{4}}') "
        f"THEN coalesce(try_strptime({t}, '%B %Y'), try_strptime({t}, '%b %Y'), try_strptime({sept}, '%b %Y')) "
        f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}') THEN try_strptime({t}, '%Y-%m') "
        f"ELSE {date(x)} END)"
    )


def label(x: str, lower: bool = False) -> str:
    t = strip(f"coalesce({x}, 'nan')")
    return f"lower({t})" if lower else t


def lead_source_std(cleaned: str) -> str:
    return (
        f"(CASE {cleaned} WHEN 'linkedin outreach' THEN 'linkedin' WHEN 'linkedin' THEN 'linkedin' "
        f"WHEN 'linkedin ads' THEN 'paid linkedin' WHEN 'google ads' THEN 'paid google' "
        f"WHEN 'google' THEN 'paid google' WHEN 'website inquiry' THEN 'website' "
        f"WHEN 'website' THEN 'website' WHEN 'conference' THEN 'event' ELSE {cleaned} END)"
    )


def category(x: str) -> str:
    return (f"(CASE WHEN {x} ILIKE '%delegate%' THEN 'Delegate' WHEN {x} ILIKE '%sponsor%' THEN 'Sponsor' "
            f"WHEN {x} ILIKE '%speaker%' THEN 'Speaker' ELSE 'Other' END)")


def stage_norm(stage: str) -> str:
    s = f"lower({stage})"
    title = (f"array_to_string(list_transform(regexp_extract_all({s}, '(\\p{{L}}+|\\P{{L}}+)'), "
             f"lambda r: upper(r[1]) || lower(r[2:])), '')")
    return (
        f"(CASE WHEN contains({s}, 'closed won') THEN 'Closed Won' "
        f"WHEN contains({s}, 'closed lost') THEN 'Closed Lost' "
        f"WHEN {s} IN ('lead', 'new lead', 'inbound lead') THEN 'Lead' "
        f"WHEN contains({s}, 'contact') THEN 'Contacted' WHEN contains({s}, 'qualif') THEN 'Qualified' "
        f"WHEN contains({s}, 'negoti') THEN 'Negotiation' ELSE {title} END)"
    )


def safe_div(a: str, b: str) -> str:
    return f"(CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0))"


PRELUDE = f"""
WITH
bad_dates AS (
  SELECT workbook, 'web_traffic' AS table_name, week_starting AS raw_value, loaded_at FROM web_traffic
   WHERE week_starting IS NOT NULL AND {date('week_starting')} IS NULL
  UNION ALL
  SELECT workbook, 'social_weekly', week_starting, loaded_at FROM social_weekly
   WHERE week_starting IS NOT NULL AND {date('week_starting')} IS NULL
  UNION ALL
  SELECT workbook, 'email_sends', send_date, loaded_at FROM email_sends
   WHERE send_date IS NOT NULL AND {date('send_date')} IS NULL
),
rejected AS (
  SELECT workbook, table_name, CAST(count(*) AS BIGINT) AS bad_values, min(raw_value) AS example
  FROM bad_dates GROUP BY workbook, table_name
),
all_workbooks AS (
  SELECT workbook FROM web_traffic UNION SELECT workbook FROM social_weekly
  UNION SELECT workbook FROM email_sends UNION SELECT workbook FROM crm_deals
  UNION SELECT workbook FROM ad_spend
),
valid_workbooks AS (
  SELECT workbook FROM all_workbooks WHERE workbook NOT IN (SELECT workbook FROM rejected)
),
web_all AS (
  SELECT row_id, workbook, {date('week_starting')} AS week_starting, sessions, ticket_inquiries,
         {number('bounce_rate')} AS bounce_rate, {number('conversion_rate')} / 100.0 AS conversion_rate,
         loaded_at
  FROM web_traffic
),
social_all AS (
  SELECT row_id, workbook, {date('week_starting')} AS week_starting, platform, impressions, engagements,
         link_clicks, {percent('engagement_rate', 'engagement_rate_is_num')} AS engagement_rate, loaded_at
  FROM social_weekly
),
email_all AS (
  SELECT row_id, workbook, {date('send_date')} AS send_date, campaign, delivered, opens, clicks,
         ticket_inquiries, CAST(revenue_attributed AS DOUBLE) AS revenue_attributed,
         {percent('open_rate', 'open_rate_is_num')} AS open_rate, {percent('ctr', 'ctr_is_num')} AS ctr,
         loaded_at
  FROM email_sends
),
deals_labelled AS (
  SELECT *, {label('lead_source', True)} AS ls_clean, {label('deal_stage')} AS stage_clean FROM crm_deals
),
deals_all AS (
  SELECT row_id, workbook, company, ls_clean AS lead_source, {lead_source_std('ls_clean')} AS lead_source_std,
         ticket_type, {category('ticket_type')} AS ticket_category, stage_clean AS deal_stage,
         {stage_norm('stage_clean')} AS stage_norm, {money('deal_value')} AS deal_value,
         {date('first_contact_date')} AS first_contact_date, {date('last_activity_date')} AS last_activity_date,
         {date('expected_close_date')} AS expected_close_date, notes, loaded_at
  FROM deals_labelled
),
ads_all AS (
  SELECT row_id, workbook, month_label, {month('month_label')} AS month_dt, platform,
         {number('budget')} AS budget, {number('spend')} AS spend, {count('impressions')} AS impressions,
         {count('clicks')} AS clicks, {number('cpm')} AS cpm, {number('cpc')} AS cpc,
         {count('conversions')} AS conversions, {number('cost_per_conversion')} AS cost_per_conversion,
         loaded_at
  FROM ad_spend
),
clean_web AS (SELECT * FROM web_all WHERE workbook IN (SELECT workbook FROM valid_workbooks)),
clean_social AS (SELECT * FROM social_all WHERE workbook IN (SELECT workbook FROM valid_workbooks)),
clean_email AS (SELECT * FROM email_all WHERE workbook IN (SELECT workbook FROM valid_workbooks)),
clean_deals AS (SELECT * FROM deals_all WHERE workbook IN (SELECT workbook FROM valid_workbooks)),
clean_ads AS (SELECT * FROM ads_all WHERE workbook IN (SELECT workbook FROM valid_workbooks))
"""


def with_prelude(select: str) -> str:
    """A complete DuckDB query: the shared CTEs followed by ``select``."""
    return PRELUDE + select
