"""Experiment analysis in DuckDB SQL. Tail probabilities are integrated using Simpson's rule."""

from tallyglass.plans.common_sql import EVENTS, explode_slices, divide, snap_to_zero

_TEST_WEEK = "DATE '2024-01-15' AS first_date, DATE '2024-01-21' AS last_date"
_TEST_WEEK_EVENTS = "feed_events WHERE event_date BETWEEN '2024-01-15' AND '2024-01-21'"
_UNIT_COUNTS = f"""
    count(*) FILTER (action = 'like') AS likes, count(*) FILTER (action = 'view') AS views,
    {divide("count(*) FILTER (action = 'like')", "count(*) FILTER (action = 'view')")} AS ctr"""
_GLOBAL_CTR = divide("sum(likes)", "sum(views)")

# The five 64-bit primes from the XXH64 specification.
_P1, _P2, _P3, _P4, _P5 = (
    f"{prime}::UHUGEINT"
    for prime in (
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    )
)
_UINT64_MODULUS = f"{2**64}::UHUGEINT"

_USER_BUCKETS = f"""
user_buckets AS (
    SELECT user_id, (xor(h3, h3 >> 32) % 50::UHUGEINT)::INTEGER AS user_bucket
    FROM (
        SELECT user_id, (user_id::HUGEINT + {2**64})::UHUGEINT % {_UINT64_MODULUS} * {_P2} % {_UINT64_MODULUS} AS k,
               xor({_P5} + 8::UHUGEINT, ((k << 31) % {_UINT64_MODULUS} | (k >> 33)) * {_P1} % {_UINT64_MODULUS}) AS h0,
               (((h0 << 27) % {_UINT64_MODULUS} | (h0 >> 37)) * {_P1} + {_P4}) % {_UINT64_MODULUS} AS h1,
               xor(h1, h1 >> 33) * {_P2} % {_UINT64_MODULUS} AS h2, xor(h2, h2 >> 29) * {_P3} % {_UINT64_MODULUS} AS h3
        FROM (SELECT DISTINCT user_id FROM feed_events)
    )
)"""


def _windowed_ctr_sql(partition_by: str, condition: str = "true") -> str:
    likes, views = (
        f"sum({column}) FILTER ({condition}) OVER (PARTITION BY {partition_by})"
        for column in ("likes", "views")
    )
    return divide(likes, views)


def _experiment_ctes(designs: str) -> str:
    """Build CTEs for the experiments' events, ``units`` and per-transformation ``samples``."""
    return f"""{EVENTS}, designs AS ({designs}), {_USER_BUCKETS},
enrolled AS (
    SELECT *, exp_group = control_group AS in_a, exp_group = treatment_group AS in_b
    FROM designs JOIN feed_events ON event_date BETWEEN first_date AND last_date
    WHERE exp_group IN (control_group, treatment_group)
),
units AS (
    SELECT *, {_windowed_ctr_sql("experiment_id, exp_group")} AS arm_rate,
           {_windowed_ctr_sql("experiment_id")} AS pooled_rate,
           {_windowed_ctr_sql("experiment_id", "in_a")} AS control_rate
    FROM (
        SELECT experiment_id, exp_group, in_a, in_b, user_id, {_UNIT_COUNTS},
               max(event_time) AS last_event_time
        FROM enrolled GROUP BY ALL
    )
),
samples AS (
    SELECT experiment_id, exp_group, in_a, in_b,
           unnest(['raw', 'smoothed', 'linearized', 'likes', 'views']) AS transformation,
           unnest([
               ctr, (likes + 5 * arm_rate) / (views + 5), likes - pooled_rate * views, likes, views
           ]) AS x
    FROM units
    UNION ALL
    SELECT experiment_id, exp_group, in_a, in_b, 'bucketed', {_GLOBAL_CTR}
    FROM units JOIN user_buckets USING (user_id)
    GROUP BY experiment_id, exp_group, in_a, in_b, user_bucket
)"""


def _group_pair_ctes(pairs: str) -> str:
    return _experiment_ctes(f"""
        SELECT row_number() OVER (ORDER BY control_group, treatment_group) AS experiment_id, *,
               {_TEST_WEEK}
        FROM ({pairs}) AS pairs(control_group, treatment_group)""")


def _integral_sql(integrand: str, low: str, high: str) -> str:
    step = f"(({high}) - ({low})) / 4000"
    node_value = integrand.format(x=f"({low} + node * {step})")
    weight = "CASE WHEN node IN (0, 4000) THEN 1 WHEN node % 2 = 1 THEN 4 ELSE 2 END"
    return f"({step} / 3 * list_sum(list_transform(range(4001), lambda node: {weight} * {node_value})))"


def welch_test_sql(samples: str, keys: str) -> str:
    """Build a subquery that runs Welch's t-test on ``samples``, grouped by ``keys``.

    The p-value integral substitutes ``t = sqrt(df) * tan(angle)``, which makes the
    Student's t density proportional to a power of ``cos(angle)``.
    """
    density = "exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(pi()) * abs(cos({x})) ** (df - 1)"
    return f"""(
        SELECT {keys}, n_control, n_treatment, mean_control, mean_treatment, t_stat, df,
               if(df < 30, 1 - 2 * {_integral_sql(density, "0", "angle")},
                  2 * {_integral_sql(density, "angle", "least(pi() / 2, angle + 10 / sqrt(df))")})
                   AS p_value
        FROM (
            SELECT *, {divide("mean_control - mean_treatment", "sqrt(ua + ub)")} AS t_stat,
                   {divide("(ua + ub) ** 2", "ua ** 2 / (n_control - 1) + ub ** 2 / (n_treatment - 1)")}
                       AS df,
                   atan(abs(t_stat) / sqrt(df)) AS angle
            FROM (
                SELECT {keys}, count(x) FILTER (in_a) AS n_control,
                       count(x) FILTER (in_b) AS n_treatment,
                       avg(x) FILTER (in_a) AS mean_control, avg(x) FILTER (in_b) AS mean_treatment,
                       var_samp(x) FILTER (in_a) / n_control
                           * sign(count(DISTINCT x) FILTER (in_a) - 1) AS ua,
                       var_samp(x) FILTER (in_b) / n_treatment
                           * sign(count(DISTINCT x) FILTER (in_b) - 1) AS ub
                FROM {samples} GROUP BY {keys}
            )
        )
    )"""


def _normal_p_value_sql(z: str) -> str:
    tail = _integral_sql("exp(-({x} ** 2) / 2) / sqrt(2 * pi())", z, f"{z} + 10")
    return f"if({z} <= 0, 1, 2 * {tail})"


def _mann_whitney_sql(samples: str, keys: str) -> str:
    return f"""(
        SELECT {keys}, n1 AS n_control, n2 AS n_treatment, u_stat, z, {_normal_p_value_sql("z")} AS p_value
        FROM (
            SELECT {keys}, count(x) FILTER (side = 1) AS n1, count(x) FILTER (side = 2) AS n2,
                   if(n2 > 0, sum(place) FILTER (side = 1) - n1 * (n1 + 1) / 2, NULL) AS u_stat,
                   n1 + n2 + 1 - {divide("sum(tied * tied - 1)", "(n1 + n2) * (n1 + n2 - 1)")} AS v,
                   {divide("abs(u_stat - n1 * n2 / 2) - 0.5", "sqrt(n1 * n2 / 12 * v)")} AS z
            FROM (
                SELECT *, nullif(count(x) OVER (PARTITION BY {keys}, x), 0) AS tied,
                       rank() OVER (PARTITION BY {keys} ORDER BY x) + (tied - 1) / 2 AS place
                FROM (
                    SELECT {keys}, unnest([1, 2]) AS side,
                           unnest([if(in_a, x, NULL), if(in_b, x, NULL)]) AS x
                    FROM {samples}
                )
            ) GROUP BY {keys}
        )
    )"""


def _samples_sql(transformations: str) -> str:
    return f"""(SELECT *, unnest({transformations}) AS transformation FROM designs)
        LEFT JOIN samples USING (experiment_id, transformation)"""


def _readout_sql(welch_transformations: str) -> str:
    keys = "experiment_id, transformation"
    return f"""(
        SELECT {keys}, 'welch' AS test, n_control, n_treatment, t_stat AS statistic, p_value
        FROM {welch_test_sql(_samples_sql(welch_transformations), keys)}
        UNION ALL
        SELECT {keys}, 'mann_whitney', n_control, n_treatment, u_stat, p_value
        FROM {_mann_whitney_sql(_samples_sql("['raw', 'smoothed', 'bucketed']"), keys)}
    )"""


REGISTERED_EXPERIMENT_CTES = _experiment_ctes("FROM experiments")

_PAIR_COLUMNS = "control_group, treatment_group"
_GROUPS = f"(SELECT DISTINCT exp_group FROM {_TEST_WEEK_EVENTS})"
_ALL_PAIRS_CTES = _group_pair_ctes(
    f"FROM {_GROUPS} a JOIN {_GROUPS} b ON a.exp_group < b.exp_group"
)
_SELECT_AS_METRIC = (
    "SELECT replace(transformation, 'raw', 'ctr') AS metric, * EXCLUDE transformation"
)

_SELECT_UNITS_FROM = f"WITH {EVENTS} SELECT exp_group, user_id, {_UNIT_COUNTS} FROM"

USER_CTR = f"{_SELECT_UNITS_FROM} {_TEST_WEEK_EVENTS} AND exp_group BETWEEN 0 AND 3 GROUP BY ALL"

AA_WEEK_UNITS = f"""{_SELECT_UNITS_FROM} feed_events
WHERE event_date BETWEEN '2024-01-08' AND '2024-01-14' AND exp_group BETWEEN 0 AND 3 GROUP BY ALL"""

ALL_TIME_UNITS = (
    f"{_SELECT_UNITS_FROM} feed_events WHERE exp_group IS NOT NULL GROUP BY ALL"
)

SMOOTHED_CTR = f"""
SELECT * EXCLUDE ctr, {_windowed_ctr_sql("exp_group")} AS global_ctr,
       (likes + 5 * global_ctr) / (views + 5) AS smoothed_ctr
FROM ({USER_CTR})"""

BUCKETED_CTR = f"""
WITH {EVENTS}, {_USER_BUCKETS}
SELECT exp_group, user_bucket, count(*) AS n_units, sum(likes)::BIGINT AS likes,
       sum(views)::BIGINT AS views, {_GLOBAL_CTR} AS bucket_ctr
FROM ({USER_CTR}) JOIN user_buckets USING (user_id) GROUP BY ALL"""

VALUE_HISTOGRAMS = f"""
WITH {_group_pair_ctes("VALUES (1, 2)")}
SELECT transformation, exp_group,
       if(hi = lo, 0, least(floor(50 * (x - lo) / (hi - lo) + 1e-9), 49))::INTEGER AS bin,
       count(*) AS n_units, lo, hi
FROM (
    SELECT *, min(x) OVER chart AS lo, max(x) OVER chart AS hi FROM samples
    WHERE x IS NOT NULL AND transformation IN ('raw', 'smoothed', 'linearized')
    WINDOW chart AS (PARTITION BY transformation)
) GROUP BY ALL"""

PAIRWISE_WELCH = f"""
WITH {_ALL_PAIRS_CTES} {_SELECT_AS_METRIC}
FROM {welch_test_sql(_samples_sql("['likes', 'views', 'raw']"), f"transformation, {_PAIR_COLUMNS}")}"""

PAIRWISE_MANN_WHITNEY = f"""
WITH {_ALL_PAIRS_CTES} {_SELECT_AS_METRIC}
FROM {_mann_whitney_sql(_samples_sql("['views', 'raw']"), f"transformation, {_PAIR_COLUMNS}")}"""

AB_TESTS = f"""
WITH {_group_pair_ctes("VALUES (1, 2)")}
SELECT * EXCLUDE experiment_id FROM {_readout_sql("['raw', 'smoothed', 'bucketed']")}"""

LINEARIZED_TESTS = f"""
WITH {_group_pair_ctes("VALUES (1, 2), (0, 3)")}
SELECT {_PAIR_COLUMNS}, transformation, pooled_ctr, tests.* EXCLUDE (experiment_id, transformation)
FROM {welch_test_sql(_samples_sql("['raw', 'linearized']"), "experiment_id, transformation")} tests
JOIN designs USING (experiment_id)
LEFT JOIN (SELECT experiment_id, {_GLOBAL_CTR} AS pooled_ctr FROM units GROUP BY ALL) USING (experiment_id)"""

WELCH_BY_LEVEL = f"""
WITH {_group_pair_ctes("VALUES (0, 3)")},
level_units AS (
    SELECT slice, group_level, in_a, in_b, user_id, {_UNIT_COUNTS} FROM {explode_slices("enrolled")}
    WHERE slice = 'city' OR slice = 'os' AND os IN ('iOS', 'Android') GROUP BY ALL
)
FROM {welch_test_sql("(SELECT *, ctr AS x FROM level_units)", "slice, group_level")}"""

ARM_SUMMARY = f"""
WITH {REGISTERED_EXPERIMENT_CTES}
SELECT arms.experiment_id, arm, count(user_id) AS n_units, count(ctr) AS n_rated,
       coalesce(sum(likes), 0)::BIGINT AS likes, coalesce(sum(views), 0)::BIGINT AS views,
       avg(ctr) AS mean_ctr, var_samp(ctr) AS var_ctr, {_GLOBAL_CTR} AS global_ctr
FROM (SELECT experiment_id, unnest(['control', 'treatment', 'pooled']) AS arm FROM designs) arms
LEFT JOIN units ON units.experiment_id = arms.experiment_id
AND CASE arm WHEN 'control' THEN in_a WHEN 'treatment' THEN in_b ELSE true END
GROUP BY ALL"""

LINEARIZED_LIKES = f"""
WITH {REGISTERED_EXPERIMENT_CTES}
SELECT experiment_id, exp_group, user_id, likes, views,
       {snap_to_zero("likes - pooled_rate * views")} AS linearized_pooled,
       {snap_to_zero("likes - control_rate * views")} AS linearized_control
FROM units"""

READOUT = f"WITH {REGISTERED_EXPERIMENT_CTES} FROM {_readout_sql("['raw', 'smoothed', 'bucketed', 'linearized']")}"

WELCH_ON_CTR = f"WITH {REGISTERED_EXPERIMENT_CTES} FROM {welch_test_sql(_samples_sql("['raw']"), 'experiment_id')}"

SMOOTHED_SUPERIORITY = f"""
WITH {REGISTERED_EXPERIMENT_CTES}
SELECT experiment_id, n_control, n_treatment, 1 - u_stat / (n_control * n_treatment) AS superiority
FROM {_mann_whitney_sql(_samples_sql("['smoothed']"), "experiment_id")}"""

CUMULATIVE_WELCH_BY_DAY = f"""
WITH {REGISTERED_EXPERIMENT_CTES},
so_far AS (
    SELECT experiment_id, through AS event_date, in_a, in_b, user_id, {_UNIT_COUNTS}
    FROM (SELECT DISTINCT experiment_id, event_date AS through FROM enrolled)
    JOIN enrolled USING (experiment_id) WHERE enrolled.event_date <= through GROUP BY ALL
)
FROM {welch_test_sql("(SELECT *, ctr AS x FROM so_far)", "experiment_id, event_date")}"""

SPLIT_CHECK = f"""
WITH {REGISTERED_EXPERIMENT_CTES},
users AS (
    SELECT experiment_id, user_id, bool_or(in_a) AS a, bool_or(in_b) AS b, count(*) AS n_rows
    FROM enrolled GROUP BY ALL
)
SELECT *, {_normal_p_value_sql("sqrt(chi_square)")} AS p_value
FROM (
    SELECT experiment_id, count(*) FILTER (a AND NOT b) AS n_control,
           count(*) FILTER (b AND NOT a) AS n_treatment, count(*) FILTER (a AND b) AS n_both,
           coalesce(sum(n_rows) FILTER (a AND b), 0)::BIGINT AS rows_of_both,
           {divide("(n_control - n_treatment) ** 2", "n_control + n_treatment")} AS chi_square
    FROM designs LEFT JOIN users USING (experiment_id) GROUP BY experiment_id
)"""

MESSENGER_GUARDRAIL = f"""
WITH {REGISTERED_EXPERIMENT_CTES},
sent AS (
    SELECT experiment_id, in_a, in_b, units.user_id, count(m.user_id) AS n
    FROM units JOIN designs USING (experiment_id)
    LEFT JOIN (FROM app_events WHERE log_name = 'messages') m
    ON m.user_id = units.user_id AND m.event_date BETWEEN first_date AND last_date
    GROUP BY ALL
),
guarded AS (
    SELECT *, unnest(['messages', 'is_sender']) AS metric, unnest([n, sign(n)]) AS x
    FROM designs LEFT JOIN sent USING (experiment_id)
)
FROM {welch_test_sql("guarded", "experiment_id, metric")}"""

DETECTABLE_DIFFERENCES = f"""
WITH {EVENTS},
durations AS (SELECT unnest(range(1, 15))::INTEGER AS n_days),
units AS (
    SELECT n_days, exp_group, user_id, {_UNIT_COUNTS}
    FROM durations JOIN feed_events ON DATE '2024-01-14' - event_date BETWEEN 0 AND n_days - 1
    WHERE exp_group BETWEEN 0 AND 3 GROUP BY ALL
),
samples AS (
    SELECT n_days, unnest(['raw', 'linearized']) AS transformation,
           unnest([ctr, k + {divide("likes - k * views", "v")}]) AS x
    FROM (SELECT *, {_windowed_ctr_sql("n_days")} AS k, avg(views) OVER (PARTITION BY n_days) AS v FROM units)
)
SELECT n_days, transformation, count(x) AS n_units, avg(x) AS baseline, stddev_samp(x) AS std_dev,
       2.8016 * std_dev * sqrt({divide("8", "n_units")}) AS detectable_diff
FROM (SELECT *, unnest(['raw', 'linearized']) AS transformation FROM durations)
LEFT JOIN samples USING (n_days, transformation) GROUP BY 1, 2"""

WELCH_WITH_HISTORY = f"""
WITH {REGISTERED_EXPERIMENT_CTES},
before AS (
    SELECT experiment_id, user_id, {_UNIT_COUNTS}
    FROM designs JOIN feed_events ON first_date - event_date BETWEEN 1 AND 7 GROUP BY ALL
),
paired AS (
    SELECT experiment_id, in_a, in_b, units.ctr AS y, before.ctr AS h
    FROM units LEFT JOIN before USING (experiment_id, user_id) WHERE units.views > 0
),
fits AS (
    SELECT experiment_id, count(h) AS n_history, avg(h) AS m,
           if(count(DISTINCT h) > 1, covar_pop(h, y) / var_pop(h), 0) AS theta
    FROM designs LEFT JOIN paired USING (experiment_id) GROUP BY ALL
),
adjusted AS (SELECT *, coalesce(y - theta * (h - m), y) AS x FROM fits LEFT JOIN paired USING (experiment_id))
SELECT * EXCLUDE df FROM {welch_test_sql("adjusted", "experiment_id, n_history, theta")}"""

MINUTES_PER_SESSION = f"""
WITH {EVENTS},
gaps AS (
    SELECT experiment_id, exp_group, user_id,
           epoch(event_time - lag(event_time) OVER (PARTITION BY experiment_id, exp_group, user_id ORDER BY event_time))
               / 60 AS gap
    FROM experiments JOIN feed_events
    ON exp_group IN (control_group, treatment_group) AND event_date BETWEEN first_date AND last_date
),
arms AS (
    SELECT experiment_id, exp_group, count(DISTINCT user_id) AS n,
           sum(if(gap <= 30, gap, 0)) / sum(if(gap <= 30, 0, 1)) AS ratio
    FROM gaps GROUP BY ALL
)
SELECT e.experiment_id, coalesce(c.n, 0) AS n_control, coalesce(t.n, 0) AS n_treatment, c.ratio AS ratio_control,
       t.ratio AS ratio_treatment, t.ratio - c.ratio AS observed_diff
FROM experiments e
LEFT JOIN arms c ON c.experiment_id = e.experiment_id AND c.exp_group = control_group
LEFT JOIN arms t ON t.experiment_id = e.experiment_id AND t.exp_group = treatment_group"""
