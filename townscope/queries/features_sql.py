"""DuckDB SQL reference implementations of the feature queries."""

from townscope.queries.inputs_sql import MATRIX_CELLS_CTE

_FEATURE_SET_EXPR = """
    CASE WHEN feature SIMILAR TO 'B250(01|02|10|64|70|77)_001E' THEN 'housing'
         WHEN feature[:6] IN ('B19013', 'B19301', 'B19001') THEN 'income'
         WHEN feature SIMILAR TO 'B15003_0(17|22|23|25)E' THEN 'education'
         WHEN feature[:6] = 'B14007' THEN 'enrollment'
         WHEN feature[:6] = 'B14006' THEN 'poverty_school'
         WHEN feature[:6] = 'B09010' THEN 'child_assistance'
         WHEN feature BETWEEN 'B17001_001E' AND 'B17001_028E' THEN 'poverty_sex_age' END
"""

IRREGULAR_VALUE_COUNTS = """
    SELECT column_name,
           count(*) FILTER (value IS NULL OR isnan(value)) AS n_missing,
           count(*) FILTER (value = -666666666) AS n_sentinel,
           count(*) FILTER (isinf(value)) AS n_infinite,
           max(n_infinite) OVER () > 0 AS any_infinite
    FROM (SELECT COLUMNS(*)::DOUBLE FROM place_matrix)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name
"""

ROWS_WITH_INFINITY = f"""
    WITH {MATRIX_CELLS_CTE}
    SELECT *, coalesce(isinf(value), false) AS is_infinite FROM stored_cells
    QUALIFY bool_or(is_infinite) OVER (PARTITION BY place_fips, state_fips)
"""

PER_CAPITA_CELLS = f"WITH {MATRIX_CELLS_CTE} SELECT * FROM rates"

Z_SCORES = f"WITH {MATRIX_CELLS_CTE} SELECT * FROM z_scores"

FEATURE_SET_Z_SCORES = f"""
    WITH {MATRIX_CELLS_CTE}
    SELECT {_FEATURE_SET_EXPR} AS feature_set, state_fips, place_fips, feature, z
    FROM z_scores WHERE feature_set IS NOT NULL
"""

_LABELS_CTE = """
    labels AS (
        SELECT id AS feature, description, split(replace(description, ':', '!!'), '!!') AS levels,
               trim(array_to_string(levels[greatest(len(levels) - 1, 1):], ' - ')) AS short_label
        FROM survey_variables
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY year_id DESC, dataset_id DESC) = 1
    )
"""

DESCRIBED_Z_SCORES = f"""
    WITH {MATRIX_CELLS_CTE}, {_LABELS_CTE}
    SELECT state_fips, place_fips, feature, z, description, short_label
    FROM z_scores NATURAL LEFT JOIN labels
"""

STATE_HIGHLIGHTS = f"""
    WITH {MATRIX_CELLS_CTE}, {_LABELS_CTE}
    SELECT state_fips,
           row_number() OVER (
               PARTITION BY state_fips ORDER BY round(abs(mean_z), 9) DESC, feature
           )::INT AS position,
           feature, mean_z, description, short_label
    FROM (SELECT state_fips, feature, avg(z) AS mean_z FROM z_scores GROUP BY ALL)
    NATURAL LEFT JOIN labels
    QUALIFY position <= 5
"""

STATE_PROFILES = f"""
    WITH {MATRIX_CELLS_CTE}
    SELECT state_fips, feature, count(*) AS n_places, avg(z) AS mean, stddev_samp(z) AS std,
           min(z) AS min, quantile_cont(z, 0.25) AS p25, quantile_cont(z, 0.5) AS p50,
           quantile_cont(z, 0.75) AS p75, max(z) AS max
    FROM z_scores GROUP BY ALL
"""

PAIR_HISTOGRAMS = f"""
    WITH {MATRIX_CELLS_CTE},
    ranged AS (
        SELECT *, {_FEATURE_SET_EXPR} AS feature_set,
               min(value) OVER whole AS low, nullif(max(value) OVER whole - low, 0) AS span
        FROM clean_cells WHERE feature_set IN ('housing', 'education')
        WINDOW whole AS (PARTITION BY feature)
    ),
    binned AS (
        SELECT *, least(coalesce(floor(20 * (value - low) / span + 1e-9), 0), 19)::INT AS bin
        FROM ranged
    )
    SELECT feature_set, a.feature AS feature_a, b.feature AS feature_b,
           a.bin AS bin_a, b.bin AS bin_b, count(*) AS n_places
    FROM binned a JOIN binned b USING (feature_set, state_fips, place_fips)
    WHERE a.feature <= b.feature GROUP BY ALL
"""
