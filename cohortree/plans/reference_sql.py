"""Reference SQL (DuckDB dialect) stating what the standard jobs in ``jobs`` return.

Each constant is a complete query over the input tables registered as views
under their own names.  The SQL states the results directly (rollup, prefix
explosion, window numbering) and is used by the tests to check the Spark jobs.
"""

from __future__ import annotations

_FEATURES = "nationality, purpose, post_code, age_band, first_application, previous_issued, sex"
_NAMES = ("['nationality', 'purpose', 'post_code', 'age_band', 'first_application', "
          "'previous_issued', 'sex']")
_RENDERED = ("[nationality, purpose, post_code, age_band, "
             "CASE WHEN first_application THEN 'True' WHEN NOT first_application THEN 'False' END, "
             "CAST(previous_issued AS VARCHAR), sex]")
_ORDER = ("depth, nationality NULLS FIRST, purpose NULLS FIRST, post_code NULLS FIRST, age_band NULLS FIRST, "
          "first_application NULLS FIRST, previous_issued NULLS FIRST, sex NULLS FIRST")
_SRC_SUMS = ", ".join(f"CAST(SUM(CAST(src_{k} AS INTEGER)) AS BIGINT) AS s{k}" for k in range(1, 9))
_NODE_SRC_MAP = "MAP {" + ", ".join(f"'src_{k}': c.s{k}" for k in range(1, 9)) + "}"


def _groups(cases: str) -> str:
    return f"""
groups AS (
  SELECT {_FEATURES},
         7 - bit_count(GROUPING({_FEATURES})) AS depth,
         COUNT(*) AS n,
         CAST(SUM(CAST(hit AS INTEGER)) AS BIGINT) AS hit_sum,
         COUNT(hit) AS hit_n,
         CAST(SUM(CAST(refused AS INTEGER)) AS BIGINT) AS ref_sum,
         COUNT(refused) AS ref_n,
         {_SRC_SUMS}
  FROM {cases}
  GROUP BY ROLLUP ({_FEATURES})
),
rated AS (
  SELECT *,
         CASE WHEN hit_n > 0 THEN CAST(hit_sum AS DOUBLE) / CAST(hit_n AS DOUBLE) END AS hit_rate,
         CASE WHEN ref_n > 0 THEN CAST(ref_sum AS DOUBLE) / CAST(ref_n AS DOUBLE) END AS ref_rate,
         list_slice({_RENDERED}, 1, depth) AS path
  FROM groups
)"""


def _tree(cases: str, n: int = 20, m: int = 3, chance_hit: float = 10, chance_ref: float = 20,
          risk_hit: float = 50) -> str:
    """CTEs: groups, rated, nodes (built tree), live, coll (collapsible paths), pruned, profs, filtered."""
    return f"""{_groups(cases)},
kept AS (
  SELECT *,
         CASE WHEN depth = 0 THEN 'inbetween'
              WHEN hit_rate <= CAST({chance_hit} AS DOUBLE) / 100 AND ref_rate <= CAST({chance_ref} AS DOUBLE) / 100 THEN 'chance'
              WHEN hit_rate >= CAST({risk_hit} AS DOUBLE) / 100 THEN 'risk'
              ELSE 'inbetween' END AS profile_type
  FROM rated WHERE depth = 0 OR n >= {n}
),
numbered AS (
  SELECT row_number() OVER (ORDER BY {_ORDER}) - 1 AS node_id, * FROM kept
),
nodes AS (
  SELECT c.node_id, p.node_id AS parent_id, CAST(c.depth AS INTEGER) AS depth, c.path,
         CASE WHEN c.depth = 0 THEN 'all applications' ELSE c.path[c.depth] END AS key,
         c.profile_type, CAST(c.n AS BIGINT) AS total_count,
         CASE WHEN c.depth > 0 THEN c.hit_sum END AS hit_count,
         CASE WHEN c.depth > 0 THEN c.hit_rate * CAST(100 AS DOUBLE) END AS hit_percentage,
         CASE WHEN c.depth > 0 THEN c.ref_rate * CAST(100 AS DOUBLE) END AS refusal_percentage,
         CASE WHEN c.depth > 0 THEN {_NODE_SRC_MAP} END AS hit_counts
  FROM numbered c
  LEFT JOIN numbered p ON p.depth = c.depth - 1 AND p.path = list_slice(c.path, 1, c.depth - 1)
),
live AS (
  SELECT * FROM nodes WHERE path IN (
    SELECT DISTINCT list_slice(path, 1, j) FROM (
      SELECT path, unnest(range(0, depth + 1)) AS j FROM nodes WHERE profile_type IN ('chance', 'risk')))
),
coll AS (
  SELECT anc AS path FROM (
    SELECT list_slice(path, 1, j) AS anc, profile_type FROM (
      SELECT path, profile_type, unnest(range({m}, depth + 1)) AS j FROM live))
  GROUP BY anc HAVING min(profile_type) = max(profile_type)
),
pruned AS (
  SELECT * FROM live WHERE depth = 0 OR list_slice(path, 1, depth - 1) NOT IN (SELECT path FROM coll)
),
profs AS (
  SELECT * FROM pruned WHERE path IN (SELECT path FROM coll)
),
filtered AS (
  SELECT * FROM pruned WHERE path IN (
    SELECT DISTINCT list_slice(path, 1, j) FROM (SELECT path, unnest(range(0, depth + 1)) AS j FROM profs))
),
export AS (
  SELECT row_number() OVER (ORDER BY node_id) - 1 AS profile_id, node_id,
         MAP(list_slice({_NAMES}, 1, depth), path) AS features, path, depth,
         profile_type AS type, total_count AS size,
         hit_percentage / CAST(100 AS DOUBLE) AS hit_percentage,
         refusal_percentage / CAST(100 AS DOUBLE) AS refusal_percentage,
         hit_counts
  FROM profs
)"""


_TREE_COLS = "node_id, parent_id, depth, path, key, profile_type, total_count"

BUILD_TREE = f"""WITH {_tree('profile_cases')}
SELECT node_id, parent_id, depth, path, key, profile_type, total_count, hit_count,
       hit_percentage, refusal_percentage, hit_counts
FROM nodes"""

PREFIX_ROLLUP = f"""WITH {_groups('profile_cases')}
SELECT path, CAST(depth AS INTEGER) AS depth, CAST(n AS BIGINT) AS size, hit_sum AS hit_count,
       hit_rate, ref_rate AS refusal_rate
FROM rated WHERE depth > 0"""

PRUNE_TREE = f"WITH {_tree('profile_cases')}\nSELECT {_TREE_COLS} FROM pruned"

FILTER_MIN_DEPTH = f"WITH {_tree('profile_cases')}\nSELECT {_TREE_COLS} FROM filtered"

EXPORT_PROFILES = f"""WITH {_tree('profile_cases')}
SELECT profile_id, node_id, features, type, size, hit_percentage, refusal_percentage, hit_counts
FROM export"""

TREE_SUMMARY = f"""WITH {_tree('profile_cases')}
SELECT stage, CAST(depth AS INTEGER) AS depth, CAST(COUNT(*) AS BIGINT) AS nodes FROM (
  SELECT 'built' AS stage, depth FROM nodes
  UNION ALL SELECT 'pruned', depth FROM pruned
  UNION ALL SELECT 'filtered', depth FROM filtered
  UNION ALL SELECT 'profiles', depth FROM export)
GROUP BY stage, depth"""

LAYER_ROW_NUMBER = f"""WITH {_tree('profile_cases')}
SELECT path, depth, CAST(row_number() OVER (PARTITION BY depth ORDER BY node_id) AS INTEGER) AS layer_row
FROM nodes WHERE depth > 0"""

PARENT_EDGES = f"""WITH {_tree('profile_cases')}
SELECT node_id AS child_id, parent_id,
       CASE profile_type WHEN 'chance' THEN 'springgreen' WHEN 'inbetween' THEN 'yellow' WHEN 'risk' THEN 'red' END AS color
FROM nodes WHERE depth > 0"""

LEAVES = f"""WITH {_tree('profile_cases')}
SELECT node_id, depth, profile_type FROM nodes
WHERE depth > 0 AND node_id NOT IN (SELECT parent_id FROM nodes WHERE parent_id IS NOT NULL)"""

CHILD_SUMMARY = f"""WITH {_tree('profile_cases')},
flagged AS (
  SELECT *, node_id NOT IN (SELECT parent_id FROM nodes WHERE parent_id IS NOT NULL) AS is_leaf
  FROM nodes WHERE depth > 0
)
SELECT parent_id, CAST(COUNT(*) AS BIGINT) AS children, bool_and(is_leaf) AS all_leaves,
       list_sort(list_distinct(list(profile_type))) AS child_types
FROM flagged GROUP BY parent_id HAVING bool_or(is_leaf)"""

DROP_NEUTRAL_LEAVES = f"WITH {_tree('profile_cases')}\nSELECT node_id, depth, profile_type FROM live"

COLLAPSE_UNIFORM = f"""WITH {_tree('profile_cases')},
uniform AS (
  SELECT anc AS path FROM (
    SELECT list_slice(path, 1, j) AS anc, profile_type FROM (
      SELECT path, profile_type, unnest(range(3, depth + 1)) AS j FROM nodes))
  GROUP BY anc HAVING min(profile_type) = max(profile_type)
)
SELECT node_id, depth, profile_type FROM nodes
WHERE depth = 0 OR list_slice(path, 1, depth - 1) NOT IN (SELECT path FROM uniform)"""

LEAF_PATHS = f"""WITH {_tree('profile_cases')},
pleaves AS (
  SELECT * FROM pruned WHERE depth > 0 AND node_id NOT IN (SELECT parent_id FROM pruned WHERE parent_id IS NOT NULL)
),
steps AS (
  SELECT node_id AS leaf_id, j AS step, list_slice(path, 1, j) AS anc FROM (
    SELECT node_id, path, unnest(range(0, depth + 1)) AS j FROM pleaves)
)
SELECT s.leaf_id, CAST(s.step AS INTEGER) AS step, p.node_id, p.key
FROM steps s JOIN pruned p ON p.path = s.anc"""

NODE_LABEL = f"""WITH {_tree('profile_cases')}
SELECT node_id,
       CASE WHEN depth = 0 THEN 'all applications' ELSE
         CAST(node_id AS VARCHAR) || chr(10) || coalesce(key, 'NULL') || chr(10) || chr(10) ||
         'hit-percentage= ' || coalesce(printf('%.3f', hit_percentage), 'NULL') || '%' || chr(10) ||
         'refusal-percentage= ' || coalesce(printf('%.3f', refusal_percentage), 'NULL') || '%' || chr(10) ||
         'applications= ' || CAST(total_count AS VARCHAR) END AS label
FROM nodes"""

NODE_COLOR = f"""WITH {_tree('profile_cases')}
SELECT node_id,
       CASE WHEN depth = 0 THEN 'lightblue' WHEN profile_type = 'chance' THEN 'springgreen'
            WHEN profile_type = 'inbetween' THEN 'yellow' ELSE 'red' END AS fillcolor
FROM nodes"""

DATASET_VERSION = "SELECT CAST(max(version) AS BIGINT) AS version FROM case_table_history"

_CASE_COLUMNS = ("case_id, decided_on, nationality, purpose, post_code, age_band, first_application, "
                 "previous_issued, sex, hit, refused, src_1, src_2, src_3, src_4, src_5, src_6, src_7, src_8")

LOOKBACK_WINDOW = f"""SELECT {_CASE_COLUMNS} FROM profile_cases
WHERE decided_on > DATE '2020-01-01' AND decided_on <= DATE '2025-01-01'"""

PROFILES_AS_OF = f"""WITH lookback AS (
  SELECT * FROM profile_cases WHERE decided_on > DATE '2020-01-01' AND decided_on <= DATE '2025-01-01'
), {_tree('lookback')}
SELECT profile_id, features, type, size, hit_percentage, refusal_percentage, hit_counts FROM export"""

_APPS = """apps AS (
  SELECT DISTINCT ON (application_id) * FROM applications ORDER BY application_id
)"""

_CURRENT = f"""{_APPS},
changes AS (
  SELECT DISTINCT change_id, application_id, changed_at, decision, decided_at FROM application_updates
  WHERE application_id IN (SELECT application_id FROM apps)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY changed_at DESC, change_id DESC) AS rk,
         COUNT(*) OVER (PARTITION BY application_id) AS changes
  FROM changes
),
latest AS (
  SELECT application_id, changes, decision, decided_at FROM ranked WHERE rk = 1
),
current AS (
  SELECT a.application_id, a.applicant_id, a.post_code,
         CASE WHEN l.application_id IS NOT NULL THEN l.decision ELSE a.decision END AS decision,
         CASE WHEN l.application_id IS NOT NULL THEN l.decided_at ELSE a.decided_at END AS decided_at,
         a.nationality, a.purpose, a.age_band, a.first_application, a.previous_issued, a.sex,
         CAST(coalesce(l.changes, 0) AS BIGINT) AS changes
  FROM apps a LEFT JOIN latest l USING (application_id)
)"""


def _hit_flags(decided: str) -> str:
    """CTE ``flags``: decided applications (application_id, decision, decided_on, ...) with hit and src flags."""
    per_source = ", ".join(
        f"d.decision = 'issued' AND coalesce(max(CASE WHEN r.source_no = {k} THEN r.event_on END) > d.decided_on, false) AS src_{k}"
        for k in range(1, 9)
    )
    return f"""flags AS (
  SELECT d.application_id,
         d.decision = 'issued' AND coalesce(max(r.event_on) > d.decided_on, false) AS hit,
         {per_source}
  FROM {decided} d LEFT JOIN (SELECT * FROM partner_hits WHERE event_on IS NOT NULL) r USING (application_id)
  GROUP BY d.application_id, d.decision, d.decided_on
)"""


POST_APPROVAL_HITS = f"""WITH {_APPS},
decided AS (
  SELECT application_id, decision, CAST(decided_at AT TIME ZONE 'UTC' AS DATE) AS decided_on
  FROM apps WHERE decision IN ('issued', 'refused')
),
{_hit_flags('decided')}
SELECT f.application_id, d.decision, f.hit, {", ".join(f"f.src_{k}" for k in range(1, 9))}
FROM flags f JOIN decided d USING (application_id)"""

APPLY_DECISION_UPDATES = f"""WITH {_CURRENT}
SELECT application_id, decision, decided_at, changes FROM current"""


def _prepared(start: str, end: str) -> str:
    return f"""{_CURRENT},
decided AS (
  SELECT *, CAST(decided_at AT TIME ZONE 'UTC' AS DATE) AS decided_on FROM current
  WHERE decision IN ('issued', 'refused')
    AND CAST(decided_at AT TIME ZONE 'UTC' AS DATE) > DATE '{start}'
    AND CAST(decided_at AT TIME ZONE 'UTC' AS DATE) <= DATE '{end}'
),
{_hit_flags('decided')},
prepared AS (
  SELECT d.application_id AS case_id, d.decided_on, d.nationality, d.purpose, d.post_code, d.age_band,
         d.first_application, d.previous_issued, d.sex, f.hit,
         CAST(CASE WHEN d.decision = 'refused' THEN 1 ELSE 0 END AS INTEGER) AS refused,
         {", ".join(f"f.src_{k}" for k in range(1, 9))}
  FROM decided d JOIN flags f USING (application_id)
)"""


PREPARE_CASES = f"""WITH {_prepared('2020-07-01', '2025-07-01')}
SELECT {_CASE_COLUMNS} FROM prepared"""


def _matched(profiles: str, cases: str, case_id: str) -> str:
    """CTE ``matched``: one row per case with profile_id and profile_type."""
    return f"""rendered AS (
  SELECT {case_id} AS case_key, {_RENDERED} AS cpath FROM {cases}
),
matched AS (
  SELECT r.case_key, p.profile_id, coalesce(p.type, 'inbetween') AS profile_type
  FROM rendered r LEFT JOIN {profiles} p ON list_slice(r.cpath, 1, p.depth) = p.path
)"""


REFRESH_AND_MATCH = f"""WITH {_prepared('2020-07-01', '2025-07-01')},
{_tree('prepared')},
open_apps AS (SELECT * FROM current WHERE decision IS NULL),
{_matched('export', 'open_apps', 'application_id')}
SELECT case_key AS application_id, profile_id, profile_type FROM matched"""

MATCH_PROFILES = f"""WITH {_tree('profile_cases')}, {_APPS},
{_matched('export', 'apps', 'application_id')}
SELECT case_key AS application_id, profile_id, profile_type FROM matched"""

MATCH_TRAINING_CASES = f"""WITH {_tree('profile_cases')},
{_matched('export', 'profile_cases', 'case_id')}
SELECT e.profile_id, e.size, CAST(COUNT(m.case_key) AS BIGINT) AS matched
FROM export e LEFT JOIN matched m ON m.profile_id = e.profile_id
GROUP BY e.profile_id, e.size"""

MATCH_SUMMARY = f"""WITH {_tree('profile_cases')}, {_APPS},
{_matched('export', 'apps', 'application_id')}
SELECT a.post_code, m.profile_type, ps.region, CAST(COUNT(DISTINCT m.case_key) AS BIGINT) AS applications
FROM matched m JOIN apps a ON a.application_id = m.case_key
LEFT JOIN posts ps ON ps.post_code = a.post_code
GROUP BY a.post_code, m.profile_type, ps.region"""

SOURCE_HIT_TOTALS = f"""WITH totals AS (
  SELECT {", ".join(f"count_if(src_{k}) AS src_{k}" for k in range(1, 9))} FROM profile_cases
), long AS (
  UNPIVOT totals ON {", ".join(f"src_{k}" for k in range(1, 9))} INTO NAME flag_column VALUE hits
)
SELECT s.source_no, s.source_code, CAST(l.hits AS BIGINT) AS hits
FROM hit_sources s LEFT JOIN long l USING (flag_column)"""

FEATURE_VALUE_STATS = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS feature, {expr} AS value, CAST(COUNT(*) AS BIGINT) AS cases,
       CASE WHEN COUNT(hit) > 0 THEN CAST(SUM(CAST(hit AS INTEGER)) AS DOUBLE) / CAST(COUNT(hit) AS DOUBLE) END AS hit_rate,
       CASE WHEN COUNT(refused) > 0 THEN CAST(SUM(refused) AS DOUBLE) / CAST(COUNT(refused) AS DOUBLE) END AS refusal_rate
FROM profile_cases GROUP BY {expr}"""
    for name, expr in (
        ("nationality", "nationality"), ("purpose", "purpose"), ("post_code", "post_code"),
        ("age_band", "age_band"),
        ("first_application",
         "CASE WHEN first_application THEN 'True' WHEN NOT first_application THEN 'False' END"),
        ("previous_issued", "CAST(previous_issued AS VARCHAR)"), ("sex", "sex"),
    )
)

PROFILE_SOURCE_BREAKDOWN = f"""WITH {_tree('profile_cases')},
totals AS (
  SELECT profile_id, hit_counts,
         {" + ".join(f"coalesce(hit_counts['src_{k}'], 0)" for k in range(1, 9))} AS total
  FROM export
)
SELECT t.profile_id, s.source_no, s.source_code, t.hit_counts[s.flag_column] AS hits,
       CASE WHEN t.total > 0 THEN CAST(t.hit_counts[s.flag_column] AS DOUBLE) / CAST(t.total AS DOUBLE) END AS share
FROM totals t JOIN hit_sources s ON list_contains(map_keys(t.hit_counts), s.flag_column)"""


def _sweep_part(setting: str, n: int, m: int, chance_hit: float, chance_ref: float, risk_hit: float) -> str:
    return f"""SELECT * FROM (WITH {_tree('profile_cases', n, m, chance_hit, chance_ref, risk_hit)}
  SELECT '{setting}' AS setting, profile_id, features, type, size FROM export)"""


PARAMETER_SWEEP = "\nUNION ALL\n".join([
    _sweep_part("standard", 20, 3, 10, 20, 50),
    _sweep_part("size50", 50, 3, 10, 20, 50),
    _sweep_part("depth4", 20, 4, 10, 20, 50),
    _sweep_part("deep", 60, 5, 10, 20, 50),
    _sweep_part("strict", 20, 3, 5, 10, 40),
])


def _window_export(start: str, end: str) -> str:
    return f"""(WITH win AS (
  SELECT * FROM profile_cases WHERE decided_on > DATE '{start}' AND decided_on <= DATE '{end}'
), {_tree('win')}
SELECT path, features, type, size FROM export)"""


PROFILE_DRIFT = f"""WITH b AS {_window_export('2019-01-01', '2024-01-01')},
a AS {_window_export('2020-01-01', '2025-01-01')}
SELECT coalesce(a.features, b.features) AS features, b.type AS type_before, a.type AS type_after,
       b.size AS size_before, a.size AS size_after,
       CASE WHEN b.path IS NULL THEN 'added' WHEN a.path IS NULL THEN 'removed'
            WHEN a.type <> b.type THEN 'type_changed' ELSE 'same' END AS change
FROM b FULL OUTER JOIN a ON a.path = b.path"""

PROFILE_STABILITY = "WITH " + ",\n".join(
    f"r{i} AS {_window_export(start, end)}" for i, (start, end) in enumerate(
        [("2019-04-01", "2024-04-01"), ("2019-07-01", "2024-07-01"), ("2019-10-01", "2024-10-01"),
         ("2020-01-01", "2025-01-01")])
) + """,
seen AS (
  SELECT DATE '2024-04-01' AS as_of, * FROM r0 UNION ALL SELECT DATE '2024-07-01', * FROM r1
  UNION ALL SELECT DATE '2024-10-01', * FROM r2 UNION ALL SELECT DATE '2025-01-01', * FROM r3
),
flagged AS (
  SELECT *, CASE WHEN lag(type) OVER (PARTITION BY path ORDER BY as_of) IS NOT NULL
                  AND lag(type) OVER (PARTITION BY path ORDER BY as_of) <> type THEN 1 ELSE 0 END AS changed
  FROM seen
)
SELECT arg_max(features, as_of) AS features, COUNT(*) AS refreshes, CAST(SUM(changed) AS BIGINT) AS label_changes,
       min(as_of) AS first_seen, max(as_of) AS last_seen, arg_max(type, as_of) AS last_type
FROM flagged GROUP BY path"""

POST_APPROVAL_HITS_STREAM = f"""WITH hits AS ({POST_APPROVAL_HITS})
SELECT application_id, {", ".join(f"src_{k}" for k in range(1, 9))} FROM hits WHERE hit"""

PROFILE_LIFT = f"""WITH {_tree('profile_cases')},
overall AS (
  SELECT CASE WHEN COUNT(hit) > 0 THEN CAST(SUM(CAST(hit AS INTEGER)) AS DOUBLE) / CAST(COUNT(hit) AS DOUBLE) END AS all_hit,
         CASE WHEN COUNT(refused) > 0 THEN CAST(SUM(refused) AS DOUBLE) / CAST(COUNT(refused) AS DOUBLE) END AS all_refused
  FROM profile_cases
)
SELECT profile_id, type, size, hit_percentage, refusal_percentage,
       CASE WHEN all_hit > 0 THEN hit_percentage / all_hit END AS hit_lift,
       CASE WHEN all_refused > 0 THEN refusal_percentage / all_refused END AS refusal_lift
FROM export JOIN overall ON true"""

MATCH_TREND = f"""WITH {_tree('profile_cases')}, {_APPS},
{_matched('export', 'apps', 'application_id')},
counts AS (
  SELECT CAST(date_trunc('month', CAST(a.submitted_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
         m.profile_type, CAST(COUNT(*) AS BIGINT) AS applications
  FROM matched m JOIN apps a ON a.application_id = m.case_key
  GROUP BY 1, 2
)
SELECT month, profile_type, applications,
       CAST(applications AS DOUBLE) / CAST(SUM(applications) OVER (PARTITION BY month) AS DOUBLE) AS share
FROM counts"""

BY_QUERY = {
    "build_tree": BUILD_TREE,
    "prefix_rollup": PREFIX_ROLLUP,
    "prune_tree": PRUNE_TREE,
    "filter_min_depth": FILTER_MIN_DEPTH,
    "export_profiles": EXPORT_PROFILES,
    "tree_summary": TREE_SUMMARY,
    "layer_row_number": LAYER_ROW_NUMBER,
    "parent_edges": PARENT_EDGES,
    "leaves": LEAVES,
    "child_summary": CHILD_SUMMARY,
    "drop_neutral_leaves": DROP_NEUTRAL_LEAVES,
    "collapse_uniform": COLLAPSE_UNIFORM,
    "leaf_paths": LEAF_PATHS,
    "node_label": NODE_LABEL,
    "node_color": NODE_COLOR,
    "dataset_version": DATASET_VERSION,
    "lookback_window": LOOKBACK_WINDOW,
    "profiles_as_of": PROFILES_AS_OF,
    "post_approval_hits": POST_APPROVAL_HITS,
    "post_approval_hits_stream": POST_APPROVAL_HITS_STREAM,
    "apply_decision_updates": APPLY_DECISION_UPDATES,
    "prepare_cases": PREPARE_CASES,
    "refresh_and_match": REFRESH_AND_MATCH,
    "match_profiles": MATCH_PROFILES,
    "match_profiles_stream": MATCH_PROFILES,
    "match_training_cases": MATCH_TRAINING_CASES,
    "match_summary": MATCH_SUMMARY,
    "source_hit_totals": SOURCE_HIT_TOTALS,
    "feature_value_stats": FEATURE_VALUE_STATS,
    "profile_source_breakdown": PROFILE_SOURCE_BREAKDOWN,
    "parameter_sweep": PARAMETER_SWEEP,
    "profile_drift": PROFILE_DRIFT,
    "profile_lift": PROFILE_LIFT,
    "match_trend": MATCH_TREND,
    "profile_stability": PROFILE_STABILITY,
}
