"""Expected-result SQL (DuckDB dialect) stating what the pipeline's queries return.

Each constant is a standalone query over views named after the tables
(``job_postings``, ``jobseeker_stats``). The test suite runs them in DuckDB and
compares the results with the Spark jobs. They restate the rules in plain SQL:
ASCII-space trimming, the lenient date pattern, the strict number pattern and
half-away-from-zero rounding on the shortest decimal form of a double.
"""

from __future__ import annotations

# The lenient posting-date pattern, without look-ahead (RE2 has none).
_DATE_RE = "^ *([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([^0-9]|$)"
# A plain decimal number with optional sign, fraction and exponent.
_NUM_RE = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _parsed_date(c: str) -> str:
    return (
        f"try_cast(regexp_extract({c}, '{_DATE_RE}', 1) || '-' || "
        f"lpad(regexp_extract({c}, '{_DATE_RE}', 2), 2, '0') || '-' || "
        f"lpad(regexp_extract({c}, '{_DATE_RE}', 3), 2, '0') AS DATE)"
    )


def _number(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}, ' '), '{_NUM_RE}') THEN try_cast(trim({c}, ' ') AS DOUBLE) END"


def _round(x: str, n: int) -> str:
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,20)), {n}) AS DOUBLE)"



_VALID_POSTINGS_CTE = f"""valid_postings AS (
  SELECT * EXCLUDE (_d) REPLACE (_d AS Job_Posting_Date) FROM (
    SELECT *, {_parsed_date("Job_Posting_Date")} AS _d FROM job_postings
  )
  WHERE trim(Salary_Range, ' ') <> '' AND _d IS NOT NULL AND trim(Country, ' ') <> ''
    AND Work_Type IN ('Full-Time', 'Part-Time', 'Contract', 'Temporary', 'Intern')
    AND trim(Job_Title, ' ') <> ''
)"""

_VALID_STATS_CTE = """valid_stats AS (
  SELECT * FROM jobseeker_stats
  WHERE trim(nb_demandeurs, ' ') <> '' AND categorie = 'A' AND sexe = 'Total'
)"""

_STATS_VALUES_CTE = f"""stats_values AS (
  SELECT upper(trim(champ, ' ')) AS join_country, {_number("nb_demandeurs")} AS nb_demandeurs,
         date_periode, tranche_age
  FROM valid_stats
)"""

_ENRICHED_CTE = """enriched AS (
  SELECT upper(trim(p.Country, ' ')) AS join_country, p.*,
         s.nb_demandeurs, s.date_periode, s.tranche_age
  FROM valid_postings p LEFT JOIN stats_values s ON upper(trim(p.Country, ' ')) = s.join_country
)"""

_RANKED_CTE = """ranked AS (
  SELECT Job_Title, Country, Work_Type, CAST(count(*) AS BIGINT) AS nb_offres,
         avg(nb_demandeurs) AS avg_demandeurs,
         CAST(rank() OVER (PARTITION BY Country ORDER BY count(*) DESC) AS INTEGER) AS rank_in_country
  FROM enriched GROUP BY Job_Title, Country, Work_Type
)"""

_KEY_STATS_CTE = """key_stats AS (
  SELECT join_country AS join_key, CAST(count(*) AS BIGINT) AS k,
         CAST(count(nb_demandeurs) AS BIGINT) AS k_num, avg(nb_demandeurs) AS mean_demandeurs
  FROM stats_values GROUP BY join_country
)"""

_RANKED_NO_FANOUT_CTE = """ranked_no_fanout AS (
  SELECT g.Job_Title, g.Country, g.Work_Type, g.nb_offres, ks.mean_demandeurs AS avg_demandeurs,
         CAST(rank() OVER (PARTITION BY g.Country ORDER BY g.nb_offres DESC) AS INTEGER) AS rank_in_country
  FROM (SELECT Job_Title, Country, Work_Type, CAST(count(*) AS BIGINT) AS nb_offres
        FROM valid_postings GROUP BY ALL) g
  LEFT JOIN key_stats ks ON upper(trim(g.Country, ' ')) = ks.join_key
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_SILVER = _with(_VALID_POSTINGS_CTE, _VALID_STATS_CTE, _STATS_VALUES_CTE, _ENRICHED_CTE, _RANKED_CTE)
_SILVER_NO_FANOUT = _with(_VALID_POSTINGS_CTE, _VALID_STATS_CTE, _STATS_VALUES_CTE, _KEY_STATS_CTE, _RANKED_NO_FANOUT_CTE)

VALID_POSTINGS_SQL = _with(_VALID_POSTINGS_CTE) + "SELECT * FROM valid_postings"

VALID_STATS_SQL = _with(_VALID_STATS_CTE) + "SELECT * FROM valid_stats"

ENRICHED_POSTINGS_SQL = _SILVER + "SELECT * FROM enriched"

RANKED_GROUPS_SQL = _SILVER + "SELECT * FROM ranked"

RANKED_GROUPS_NO_FANOUT_SQL = _SILVER_NO_FANOUT + "SELECT * FROM ranked_no_fanout"

_TOP_JOBS_SELECT = f"""SELECT Job_Title AS job_title, Country AS country, Work_Type AS work_type, nb_offres,
       {_round("avg_demandeurs", 2)} AS avg_demandeurs, rank_in_country
FROM {{src}} WHERE nb_offres >= 30 AND rank_in_country <= 20
ORDER BY country, rank_in_country"""

TOP_JOBS_MART_SQL = _SILVER + _TOP_JOBS_SELECT.format(src="ranked")

TOP_JOBS_MART_NO_FANOUT_SQL = _SILVER_NO_FANOUT + _TOP_JOBS_SELECT.format(src="ranked_no_fanout")

SUPPLY_DEMAND_MART_SQL = _SILVER + f"""SELECT country, nb_offres_total, avg_demandeurs,
       {_round("CASE WHEN avg_demandeurs + 1 <> 0 THEN nb_offres_total / (avg_demandeurs + 1) END", 4)}
         AS ratio_offres_demandeurs
FROM (SELECT join_country AS country, CAST(count(*) AS BIGINT) AS nb_offres_total,
             {_round("avg(nb_demandeurs)", 2)} AS avg_demandeurs
      FROM enriched WHERE nb_demandeurs IS NOT NULL GROUP BY join_country)
ORDER BY nb_offres_total DESC"""

SUPPLY_DEMAND_MART_NO_FANOUT_SQL = _with(
    _VALID_POSTINGS_CTE, _VALID_STATS_CTE, _STATS_VALUES_CTE, _KEY_STATS_CTE
) + f"""SELECT country, nb_offres_total, avg_demandeurs,
       {_round("CASE WHEN avg_demandeurs + 1 <> 0 THEN nb_offres_total / (avg_demandeurs + 1) END", 4)}
         AS ratio_offres_demandeurs
FROM (SELECT ks.join_key AS country, CAST(count(*) AS BIGINT) AS nb_offres_total,
             {_round("any_value(ks.mean_demandeurs)", 2)} AS avg_demandeurs
      FROM valid_postings p JOIN key_stats ks ON upper(trim(p.Country, ' ')) = ks.join_key
      WHERE ks.mean_demandeurs IS NOT NULL GROUP BY ks.join_key)
ORDER BY nb_offres_total DESC"""

_PROFILE_SELECT = f"""SELECT Work_Type AS work_type, CAST(count(*) AS BIGINT) AS nb_combinaisons,
       {_round("avg(nb_offres)", 2)} AS avg_offres_par_metier,
       {_round("avg(rank_in_country)", 2)} AS avg_rank
FROM {{src}} GROUP BY Work_Type ORDER BY avg_offres_par_metier DESC"""

CONTRACT_PROFILE_MART_SQL = _SILVER + _PROFILE_SELECT.format(src="ranked")

CONTRACT_PROFILE_MART_NO_FANOUT_SQL = _SILVER_NO_FANOUT + _PROFILE_SELECT.format(src="ranked_no_fanout")

TOP5_PER_COUNTRY_SQL = _SILVER + "SELECT * FROM ranked WHERE rank_in_country <= 5 ORDER BY Country, rank_in_country"

TITLE_TOTALS_SQL = _SILVER + """SELECT Job_Title, CAST(sum(nb_offres) AS BIGINT) AS total_offres
FROM ranked GROUP BY Job_Title ORDER BY total_offres DESC"""

COUNTRY_TOTALS_SQL = _SILVER + """SELECT Country, CAST(sum(nb_offres) AS BIGINT) AS total_offres
FROM ranked GROUP BY Country ORDER BY total_offres DESC"""

STATS_BY_KEY_SQL = _with(_VALID_STATS_CTE, _STATS_VALUES_CTE, _KEY_STATS_CTE) + "SELECT * FROM key_stats"

JOIN_FANOUT_AUDIT_SQL = _with(_VALID_POSTINGS_CTE, _VALID_STATS_CTE, _STATS_VALUES_CTE, _KEY_STATS_CTE) + """
SELECT p.join_key, p.n_postings, CAST(coalesce(ks.k, 0) AS BIGINT) AS k,
       CAST(coalesce(ks.k_num, 0) AS BIGINT) AS k_num,
       CAST(p.n_postings * greatest(coalesce(ks.k, 0), 1) AS BIGINT) AS joined_rows
FROM (SELECT upper(trim(Country, ' ')) AS join_key, CAST(count(*) AS BIGINT) AS n_postings
      FROM valid_postings GROUP BY 1) p
LEFT JOIN key_stats ks ON p.join_key = ks.join_key"""

VALIDATION_FUNNEL_SQL = f"""WITH r AS (
  SELECT coalesce(trim(Salary_Range, ' ') <> '', false) AS r1,
         coalesce({_parsed_date("Job_Posting_Date")} IS NOT NULL, false) AS r2,
         coalesce(trim(Country, ' ') <> '', false) AS r3,
         coalesce(Work_Type IN ('Full-Time', 'Part-Time', 'Contract', 'Temporary', 'Intern'), false) AS r4,
         coalesce(trim(Job_Title, ' ') <> '', false) AS r5
  FROM job_postings
)
SELECT * FROM (
  SELECT 0 AS step, 'input' AS rule, CAST(count(*) AS BIGINT) AS n_rows FROM r
  UNION ALL SELECT 1, 'salary', CAST(count_if(r1) AS BIGINT) FROM r
  UNION ALL SELECT 2, 'date', CAST(count_if(r1 AND r2) AS BIGINT) FROM r
  UNION ALL SELECT 3, 'country', CAST(count_if(r1 AND r2 AND r3) AS BIGINT) FROM r
  UNION ALL SELECT 4, 'work_type', CAST(count_if(r1 AND r2 AND r3 AND r4) AS BIGINT) FROM r
  UNION ALL SELECT 5, 'title', CAST(count_if(r1 AND r2 AND r3 AND r4 AND r5) AS BIGINT) FROM r
) ORDER BY step"""

RULE_FAILURE_COUNTS_SQL = f"""WITH r AS (
  SELECT coalesce(trim(Salary_Range, ' ') <> '', false) AS r1,
         coalesce({_parsed_date("Job_Posting_Date")} IS NOT NULL, false) AS r2,
         coalesce(trim(Country, ' ') <> '', false) AS r3,
         coalesce(Work_Type IN ('Full-Time', 'Part-Time', 'Contract', 'Temporary', 'Intern'), false) AS r4,
         coalesce(trim(Job_Title, ' ') <> '', false) AS r5
  FROM job_postings
)
SELECT 'salary' AS rule, CAST(count_if(NOT r1) AS BIGINT) AS n_failed FROM r
UNION ALL SELECT 'date', CAST(count_if(NOT r2) AS BIGINT) FROM r
UNION ALL SELECT 'country', CAST(count_if(NOT r3) AS BIGINT) FROM r
UNION ALL SELECT 'work_type', CAST(count_if(NOT r4) AS BIGINT) FROM r
UNION ALL SELECT 'title', CAST(count_if(NOT r5) AS BIGINT) FROM r"""

QUARANTINED_POSTINGS_SQL = f"""SELECT * FROM (
  SELECT *, CASE
      WHEN NOT coalesce(trim(Salary_Range, ' ') <> '', false) THEN 'salary'
      WHEN NOT coalesce({_parsed_date("Job_Posting_Date")} IS NOT NULL, false) THEN 'date'
      WHEN NOT coalesce(trim(Country, ' ') <> '', false) THEN 'country'
      WHEN NOT coalesce(Work_Type IN ('Full-Time', 'Part-Time', 'Contract', 'Temporary', 'Intern'), false)
        THEN 'work_type'
      WHEN NOT coalesce(trim(Job_Title, ' ') <> '', false) THEN 'title'
    END AS failed_rule
  FROM job_postings
) WHERE failed_rule IS NOT NULL"""

STATS_VALIDATION_FUNNEL_SQL = """SELECT 0 AS step, 'input' AS rule, CAST(count(*) AS BIGINT) AS n_rows FROM jobseeker_stats
UNION ALL SELECT 1, 'nb_demandeurs', CAST(count_if(coalesce(trim(nb_demandeurs, ' ') <> '', false)) AS BIGINT)
  FROM jobseeker_stats
UNION ALL SELECT 2, 'categorie',
  CAST(count_if(coalesce(trim(nb_demandeurs, ' ') <> '', false) AND coalesce(categorie = 'A', false)) AS BIGINT)
  FROM jobseeker_stats
UNION ALL SELECT 3, 'sexe',
  CAST(count_if(coalesce(trim(nb_demandeurs, ' ') <> '', false) AND coalesce(categorie = 'A', false)
                AND coalesce(sexe = 'Total', false)) AS BIGINT)
  FROM jobseeker_stats"""

POSTING_DATE_PARSES_SQL = f"""SELECT Job_Posting_Date AS raw_date, {_parsed_date("Job_Posting_Date")} AS posting_date,
       CAST(count(*) AS BIGINT) AS n_rows
FROM job_postings WHERE Job_Posting_Date IS NOT NULL GROUP BY Job_Posting_Date"""

COUNTRY_KEY_SPELLINGS_SQL = """SELECT Country AS country_raw, upper(trim(Country, ' ')) AS join_key,
       CAST(count(*) AS BIGINT) AS n_rows
FROM job_postings WHERE Country IS NOT NULL GROUP BY Country"""

JOBSEEKER_COUNT_CASTS_SQL = f"""SELECT nb_demandeurs AS raw_value, {_number("nb_demandeurs")} AS demandeurs,
       CAST(count(*) AS BIGINT) AS n_rows
FROM jobseeker_stats WHERE nb_demandeurs IS NOT NULL GROUP BY nb_demandeurs"""

PROCESSOR_STAGE_COUNTS_SQL = _SILVER + """SELECT 'raw_postings' AS stage, CAST(count(*) AS BIGINT) AS n_rows FROM job_postings
UNION ALL SELECT 'raw_stats', CAST(count(*) AS BIGINT) FROM jobseeker_stats
UNION ALL SELECT 'valid_postings', CAST(count(*) AS BIGINT) FROM valid_postings
UNION ALL SELECT 'valid_stats', CAST(count(*) AS BIGINT) FROM valid_stats
UNION ALL SELECT 'joined', CAST(count(*) AS BIGINT) FROM enriched
UNION ALL SELECT 'ranked', CAST(count(*) AS BIGINT) FROM ranked"""

_TOP_JOBS_CTE = f"""top_jobs AS (
  SELECT Job_Title AS job_title, Country AS country, Work_Type AS work_type, nb_offres,
         {_round("avg_demandeurs", 2)} AS avg_demandeurs, rank_in_country
  FROM ranked WHERE nb_offres >= 30 AND rank_in_country <= 20
)"""

_CONTRACT_PROFILE_CTE = f"""contract_profile AS (
  SELECT Work_Type AS work_type, CAST(count(*) AS BIGINT) AS nb_combinaisons,
         {_round("avg(nb_offres)", 2)} AS avg_offres_par_metier,
         {_round("avg(rank_in_country)", 2)} AS avg_rank
  FROM ranked GROUP BY Work_Type
)"""

_GOLD = _with(
    _VALID_POSTINGS_CTE, _VALID_STATS_CTE, _STATS_VALUES_CTE, _ENRICHED_CTE, _RANKED_CTE, _TOP_JOBS_CTE,
    _CONTRACT_PROFILE_CTE,
)

DATAMART_ROW_COUNTS_SQL = _GOLD + """SELECT 'datamart_top_metiers' AS mart, CAST(count(*) AS BIGINT) AS n_rows FROM top_jobs
UNION ALL SELECT 'datamart_chomage_vs_offres', CAST(count(DISTINCT join_country) AS BIGINT)
  FROM enriched WHERE nb_demandeurs IS NOT NULL
UNION ALL SELECT 'datamart_profils_demandes', CAST(count(*) AS BIGINT) FROM contract_profile"""

TOP_TITLES_REPORT_SQL = _GOLD + """SELECT job_title, CAST(sum(nb_offres) AS BIGINT) AS total_offres
FROM top_jobs GROUP BY job_title ORDER BY total_offres DESC, job_title LIMIT 10"""

TOP_COUNTRIES_REPORT_SQL = _GOLD + """SELECT country, CAST(sum(nb_offres) AS BIGINT) AS total_offres
FROM top_jobs GROUP BY country ORDER BY total_offres DESC, country LIMIT 15"""

CONTRACT_MIX_REPORT_SQL = _GOLD + f"""SELECT work_type, nb_combinaisons, avg_offres_par_metier,
       {_round("100.0 * nb_combinaisons / sum(nb_combinaisons) OVER ()", 1)} AS share_pct
FROM contract_profile ORDER BY avg_offres_par_metier DESC"""

CONTRACT_PROFILE_SERVED_SQL = _GOLD + """SELECT * FROM contract_profile
ORDER BY avg_offres_par_metier DESC, work_type"""

_PAGE_SELECT = """SELECT {cols}, total, CAST((total + {size} - 1) // {size} AS BIGINT) AS total_pages FROM (
  SELECT *, row_number() OVER (ORDER BY {order}) AS _place, CAST(count(*) OVER () AS BIGINT) AS total
  FROM {src} {where}
) WHERE _place BETWEEN {first} AND {last} ORDER BY _place"""

_TOP_JOBS_COLS = "job_title, country, work_type, nb_offres, avg_demandeurs, rank_in_country"
_TOP_JOBS_ORDER = "country, rank_in_country, job_title, work_type"

TOP_JOBS_FIRST_PAGE_SQL = _GOLD + _PAGE_SELECT.format(
    cols=_TOP_JOBS_COLS, size=20, order=_TOP_JOBS_ORDER, src="top_jobs", where="", first=1, last=20
)

TOP_JOBS_FRANCE_PAGE2_SQL = _GOLD + _PAGE_SELECT.format(
    cols=_TOP_JOBS_COLS, size=5, order=_TOP_JOBS_ORDER, src="top_jobs", where="WHERE country = 'France'", first=6,
    last=10,
)

TOP_JOBS_FRANCE_LOOSE_PAGE_SQL = _GOLD + _PAGE_SELECT.format(
    cols=_TOP_JOBS_COLS, size=50, order=_TOP_JOBS_ORDER, src="top_jobs",
    where="WHERE strip_accents(lower(country)) = strip_accents(lower('france'))", first=1, last=50,
)

SUPPLY_DEMAND_FIRST_PAGE_SQL = f"""WITH sd AS ({SUPPLY_DEMAND_MART_SQL})
""" + _PAGE_SELECT.format(
    cols="country, nb_offres_total, avg_demandeurs, ratio_offres_demandeurs", size=20,
    order="nb_offres_total DESC, country", src="sd", where="", first=1, last=20,
)

TOP_JOBS_PAGE_TOTALS_SQL = _GOLD + """SELECT country, CAST(count(*) AS BIGINT) AS total,
       CAST((count(*) + 19) // 20 AS BIGINT) AS total_pages
FROM top_jobs GROUP BY country"""

TOP_JOBS_ALL_PAGES_SQL = _GOLD + f"""SELECT {_TOP_JOBS_COLS},
       CAST((_place - 1) // 20 + 1 AS INTEGER) AS page, CAST((_place - 1) % 20 + 1 AS INTEGER) AS position
FROM (SELECT *, row_number() OVER (ORDER BY {_TOP_JOBS_ORDER}) AS _place FROM top_jobs)
ORDER BY _place"""

_RANKED_BY_DAY_CTE = """ranked_by_day AS (
  SELECT Job_Title, Country, Work_Type, CAST(count(*) AS BIGINT) AS nb_offres,
         avg(nb_demandeurs) AS avg_demandeurs,
         CAST(rank() OVER (PARTITION BY batch_day, Country ORDER BY count(*) DESC) AS INTEGER) AS rank_in_country,
         batch_day
  FROM enriched GROUP BY batch_day, Job_Title, Country, Work_Type
)"""

_SILVER_BY_DAY = _with(_VALID_POSTINGS_CTE, _VALID_STATS_CTE, _STATS_VALUES_CTE, _ENRICHED_CTE, _RANKED_BY_DAY_CTE)

RANKED_GROUPS_BY_DAY_SQL = _SILVER_BY_DAY + "SELECT * FROM ranked_by_day"

TOP_JOBS_ALL_SNAPSHOTS_SQL = _SILVER_BY_DAY + f"""SELECT Job_Title AS job_title, Country AS country,
       Work_Type AS work_type, nb_offres, {_round("avg_demandeurs", 2)} AS avg_demandeurs, rank_in_country,
       batch_day AS snapshot_day
FROM ranked_by_day WHERE nb_offres >= 30 AND rank_in_country <= 20"""

CONTRACT_PROFILE_ALL_SNAPSHOTS_SQL = _SILVER_BY_DAY + _PROFILE_SELECT.format(src="ranked_by_day")

CURRENT_POSTINGS_SQL = """SELECT DISTINCT p.* FROM job_postings p
JOIN (SELECT Job_Id, max(batch_day) AS last_day FROM job_postings WHERE Job_Id IS NOT NULL GROUP BY Job_Id) l
  ON p.Job_Id = l.Job_Id AND p.batch_day = l.last_day"""

LATEST_SNAPSHOT_SQL = """SELECT * EXCLUDE (batch_day), CAST(year(batch_day) AS INTEGER) AS year,
       CAST(month(batch_day) AS INTEGER) AS month, CAST(day(batch_day) AS INTEGER) AS day
FROM job_postings WHERE batch_day = (SELECT max(batch_day) FROM job_postings)"""

BRONZE_OVERWRITE_SNAPSHOT_SQL = """SELECT * EXCLUDE (batch_day), 2024 AS year, 7 AS month, 2 AS day
FROM job_postings"""

BACKFILL_DAY_COUNTS_SQL = """SELECT CAST(year(batch_day) AS INTEGER) AS year, CAST(month(batch_day) AS INTEGER) AS month,
       CAST(day(batch_day) AS INTEGER) AS day, CAST(count(*) AS BIGINT) AS n_rows
FROM job_postings GROUP BY batch_day"""

STATS_LANDED_SQL = """SELECT *, '2024' AS year, '07' AS month, '01' AS day FROM jobseeker_stats"""

_DAY_SNAPSHOT_SELECT = """SELECT Job_Title, Country, Work_Type, nb_offres, avg_demandeurs, rank_in_country,
       CAST(year(batch_day) AS INTEGER) AS year, CAST(month(batch_day) AS INTEGER) AS month,
       CAST(day(batch_day) AS INTEGER) AS day
FROM ranked_by_day WHERE batch_day IN ({days})"""

SILVER_DATED_SNAPSHOTS_SQL = _SILVER_BY_DAY + _DAY_SNAPSHOT_SELECT.format(days="DATE '2024-01-02', DATE '2024-01-03'")

RERUN_DAY_SNAPSHOTS_SQL = _SILVER_BY_DAY + _DAY_SNAPSHOT_SELECT.format(days="DATE '2024-03-14', DATE '2024-03-15'")

VALID_POSTINGS_BY_COUNTRY_SQL = _with(_VALID_POSTINGS_CTE) + """SELECT Country, CAST(count(*) AS BIGINT) AS n_valid
FROM valid_postings GROUP BY Country"""

# Shared fragments for expected-result SQL kept beside other jobs.
VALID_POSTINGS_CTE = _VALID_POSTINGS_CTE
VALID_STATS_CTE = _VALID_STATS_CTE


def with_ctes(*ctes: str) -> str:
    """``WITH`` clause joining the given common table expressions."""
    return _with(*ctes)
