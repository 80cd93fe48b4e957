"""Brute-force DuckDB reference SQL for the model queries that can be expressed in SQL."""

from townscope.queries.inputs_sql import IS_COUNT_FEATURE, MATRIX_CELLS_CTE

_CORRELATIONS_CTE = f"""
    {MATRIX_CELLS_CTE},
    feature_vectors AS (
        SELECT feature, list(z ORDER BY state_fips, place_fips) AS z, min(z) < max(z) AS varies
        FROM z_scores GROUP BY feature
    ),
    correlations AS (
        SELECT a.feature AS feature_a, b.feature AS feature_b,
               if(a.varies AND b.varies, list_dot_product(a.z, b.z) / len(a.z), NULL) AS r
        FROM feature_vectors a, feature_vectors b
    )
"""

CORRELATIONS = f"WITH {_CORRELATIONS_CTE} SELECT * FROM correlations"

RANKED_CORRELATIONS = f"""
    WITH {_CORRELATIONS_CTE}
    SELECT row_number() OVER (
               ORDER BY round(abs(r), 9) DESC, feature_a, feature_b
           )::INT AS position,
           feature_a, feature_b, abs(r) AS abs_r
    FROM correlations WHERE feature_a != feature_b AND r IS NOT NULL
"""

NEAREST_PLACES = f"""
    WITH {MATRIX_CELLS_CTE},
    points AS (
        SELECT state_fips, place_fips, list(z ORDER BY feature) AS z FROM z_scores GROUP BY ALL
    )
    SELECT a.state_fips, a.place_fips,
           row_number() OVER (
               PARTITION BY a.state_fips, a.place_fips
               ORDER BY round(list_distance(a.z, b.z), 6), b.state_fips, b.place_fips
           )::INT AS position,
           b.state_fips AS other_state_fips, b.place_fips AS other_place_fips,
           list_distance(a.z, b.z) AS distance
    FROM points a JOIN points b ON a.state_fips != b.state_fips OR a.place_fips != b.place_fips
    QUALIFY position <= 10
"""

NEAREST_STATES = f"""
    WITH {MATRIX_CELLS_CTE},
    points AS (
        SELECT state_fips, list(z ORDER BY feature) AS z
        FROM (SELECT state_fips, feature, avg(z) AS z FROM z_scores GROUP BY ALL) GROUP BY ALL
    )
    SELECT a.state_fips, b.state_fips AS other_state_fips,
           row_number() OVER (
               PARTITION BY a.state_fips ORDER BY round(list_distance(a.z, b.z), 6), b.state_fips
           )::INT AS position,
           list_distance(a.z, b.z) AS distance
    FROM points a JOIN points b ON a.state_fips != b.state_fips
"""

NEAREST_COUNTIES = f"""
    WITH county_rows AS (
        SELECT DISTINCT dataset_id, year_id, state_fips, county_fips,
               variable_id AS feature, estimate
        FROM estimates WHERE county_fips IS NOT NULL AND place_fips IS NULL
    ),
    clean_cells AS (
        SELECT *, coalesce(nullif(estimate, -666666666), 0) AS value
        FROM (SELECT DISTINCT dataset_id, year_id, state_fips, county_fips FROM county_rows)
        NATURAL JOIN (SELECT DISTINCT dataset_id, year_id, feature FROM county_rows)
        NATURAL LEFT JOIN county_rows
    ),
    rates AS (
        SELECT *, sum(if(feature = 'B01003_001E', value, 0)) OVER county AS population,
               if({IS_COUNT_FEATURE}, coalesce(value / nullif(population, 0), 0), value) AS rate
        FROM clean_cells
        WINDOW county AS (PARTITION BY dataset_id, year_id, state_fips, county_fips)
    ),
    z_scores AS (
        SELECT *, if(min(rate) OVER whole = max(rate) OVER whole, 0,
                     (rate - avg(rate) OVER whole) / stddev_pop(rate) OVER whole) AS z
        FROM rates WINDOW whole AS (PARTITION BY dataset_id, year_id, feature)
    ),
    points AS (
        SELECT dataset_id, year_id, state_fips, county_fips, list(z ORDER BY feature) AS z
        FROM z_scores GROUP BY ALL
    )
    SELECT dataset_id, year_id, a.state_fips, a.county_fips,
           row_number() OVER (
               PARTITION BY dataset_id, year_id, a.state_fips, a.county_fips
               ORDER BY round(list_distance(a.z, b.z), 6), b.state_fips, b.county_fips
           )::INT AS position,
           b.state_fips AS other_state_fips, b.county_fips AS other_county_fips,
           list_distance(a.z, b.z) AS distance
    FROM points a JOIN points b USING (dataset_id, year_id)
    WHERE a.state_fips != b.state_fips OR a.county_fips != b.county_fips
    QUALIFY position <= 10
"""
