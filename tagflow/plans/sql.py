"""Shared DuckDB text for the reference SQL that states what a job returns.

Each job module keeps its own reference SQL as a constant beside its code;
these are the common table expressions they start from, written plainly with
whole-table window functions (fine for a test oracle, not for a cluster).
The raw tables are registered as views under their own names.
"""

# Usable samples: parseable time, registered recording, idx by time then sample_id.
SAMPLES_CTE = """
parsed AS (
  SELECT sample_id, recording_id, datetime, accX AS acc_x, accY AS acc_y, accZ AS acc_z,
         try_strptime(datetime, '%Y-%m-%d %H:%M:%S.%g') AS ts
  FROM acc_samples),
samples AS (
  SELECT p.sample_id, p.recording_id, r.recording_id AS external_id, p.ts,
         CAST(row_number() OVER (PARTITION BY p.recording_id ORDER BY p.ts, p.sample_id) - 1 AS BIGINT) AS idx,
         count(*) OVER (PARTITION BY p.recording_id) AS n_rec,
         p.acc_x, p.acc_y, p.acc_z
  FROM parsed p JOIN recordings r ON p.recording_id = r.id
  WHERE p.ts IS NOT NULL)"""

# Usable observation intervals resolved to recordings.id, and per-sample labels.
LABELLED_CTE = SAMPLES_CTE + """,
obs AS (
  SELECT o.obs_seq, r.id AS recording_id, lower(trim(o.behaviour)) AS behavior,
         timezone('UTC', o.start_dt_real) AS start_time, timezone('UTC', o.stop_dt_real) AS end_time
  FROM observations o JOIN recordings r ON trim(o.recording_id) = r.recording_id
  WHERE o.stop_dt_real IS NOT NULL AND o.start_dt_real <= o.stop_dt_real),
lab AS (
  SELECT s.sample_id, arg_max(o.behavior, o.obs_seq) AS behavior
  FROM samples s JOIN obs o ON o.recording_id = s.recording_id AND s.ts BETWEEN o.start_time AND o.end_time
  GROUP BY s.sample_id),
labelled AS (
  SELECT s.*, coalesce(lab.behavior, 'unknown') AS behavior
  FROM samples s LEFT JOIN lab USING (sample_id))"""

# Subject per recording: latest deployment entry by trimmed id, else the external id.
SUBJECTS_CTE = """
dep AS (
  SELECT trim(recording_id) AS ext, arg_max(animal_id, entry_id) AS animal
  FROM deployments GROUP BY 1),
subjects AS (
  SELECT r.id AS recording_id, r.recording_id AS external_id,
         coalesce(d.animal, r.recording_id) AS subject_id, d.animal IS NOT NULL AS has_deployment
  FROM recordings r LEFT JOIN dep d ON d.ext = r.recording_id)"""


def calibration_params_cte(source: str = "calib_poses") -> str:
    """Long-layout calibration parameters as one row ``params``."""
    parts = []
    for a in "xyz":
        for sign, pats in (("p", (f"+{a}", f"pos_{a}", f"{a}_up")), ("m", (f"-{a}", f"neg_{a}", f"{a}_down"))):
            whens = " ".join(
                f"WHEN bool_or(contains(lower(orientation), '{p}')) THEN avg(acc_{a}) FILTER (WHERE contains(lower(orientation), '{p}'))"
                for p in pats
            )
            parts.append(f"CASE {whens} END AS {sign}_{a}")
    means = ",\n    ".join(parts)
    cols = []
    for a in "xyz":
        cols.append(f"CASE WHEN p_{a} IS NOT NULL AND m_{a} IS NOT NULL THEN (p_{a} + m_{a}) / 2 ELSE 0.0 END AS {a}_offset")
    for a in "xyz":
        cols.append(f"CASE WHEN p_{a} IS NOT NULL AND m_{a} IS NOT NULL THEN (p_{a} - m_{a}) / 2 ELSE 1.0 END AS {a}_scale")
    return f"""
pose_means AS (
  SELECT
    {means}
  FROM {source}),
params AS (
  SELECT {', '.join(cols)} FROM pose_means)"""


def calibrate_sql(axis: str, alias: str = "s") -> str:
    raw = f"{alias}.acc_{axis}"
    return (
        f"CASE WHEN params.{axis}_scale = 0 THEN {raw} - params.{axis}_offset "
        f"ELSE ({raw} - params.{axis}_offset) / params.{axis}_scale END"
    )


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip("\n") for c in ctes) + "\n"


def window_members_cte(size: int, step: int, source: str = "samples", name: str = "members") -> str:
    """Full sliding windows of ``size`` rows every ``step`` rows, as membership rows ``name``."""
    return f"""
{name}_ids AS (
  SELECT recording_id, unnest(range(0, (n_rec - {size}) // {step} + 1)) AS window_id
  FROM (SELECT DISTINCT recording_id, n_rec FROM {source}) WHERE n_rec >= {size}),
{name} AS (
  SELECT s.*, w.window_id, w.window_id * {step} AS window_start_idx, w.window_id * {step} + {size} AS window_end_idx
  FROM {source} s JOIN {name}_ids w ON s.recording_id = w.recording_id
   AND s.idx >= w.window_id * {step} AND s.idx < w.window_id * {step} + {size})"""

# Samples with calibrated axes (long-layout pose parameters), as ``calibrated``.
CALIBRATED_CTE = SAMPLES_CTE + "," + calibration_params_cte() + f""",
calibrated AS (
  SELECT s.sample_id, s.recording_id, s.external_id, s.ts, s.idx, s.n_rec,
         {calibrate_sql('x')} AS acc_x, {calibrate_sql('y')} AS acc_y, {calibrate_sql('z')} AS acc_z
  FROM samples s CROSS JOIN params)"""


def axis_values_cte(members: str = "members", name: str = "axis_values") -> str:
    """Window members in long form: one row per member and axis, ``j`` the position in the window."""
    parts = [
        f"SELECT recording_id, window_id, idx - window_start_idx AS j, '{a}' AS axis, acc_{a} AS v FROM {members}"
        for a in "xyz"
    ]
    return f"""
{name} AS (
  {' UNION ALL '.join(parts)})"""
