"""DuckDB reference SQL defining the expected results of the maintenance queries."""

from townscope.queries.inputs_sql import DECODED_LOG_CTE

CONSTRAINT_VIOLATIONS = """
    WITH keyed AS (
        SELECT 'survey_datasets' AS table_name, id AS row_key, [id, code, frequency] AS texts
        FROM survey_datasets
        UNION ALL BY NAME
        SELECT 'survey_years' AS table_name, id::VARCHAR AS row_key, dataset_id FROM survey_years
        UNION ALL BY NAME
        SELECT * REPLACE (concat(row_key, '|', dataset_id, '|', year_id) AS row_key) FROM (
            SELECT 'survey_groups' AS table_name, id AS row_key, [id, description] AS texts, *
            FROM survey_groups
            UNION ALL BY NAME
            SELECT 'survey_variables' AS table_name, id AS row_key, [id, description] AS texts, *
            FROM survey_variables
            UNION ALL BY NAME
            SELECT 'geo_states' AS table_name, concat(state_fips) AS row_key, * FROM geo_states
            UNION ALL BY NAME
            SELECT 'geo_counties' AS table_name, concat(county_fips, '|', state_fips) AS row_key, *
            FROM geo_counties
            UNION ALL BY NAME
            SELECT 'geo_places' AS table_name, concat(place_fips, '|', state_fips) AS row_key, *
            FROM geo_places
            UNION ALL BY NAME
            SELECT 'estimates' AS table_name, *,
                   concat(place_fips, '|', state_fips, '|', county_fips, '|', variable_id)
                       AS row_key
            FROM estimates
        )
    ),
    broken AS (
        SELECT table_name, row_key, 'duplicate_key' AS rule FROM keyed
        GROUP BY ALL HAVING count(*) > 1
        UNION SELECT table_name, row_key, 'too_long' FROM keyed
        WHERE list_max([length(t) FOR t IN list_concat(
            texts, [dataset_id, group_id, variable_id, state_name, county_name, place_name])]) > 255
        UNION SELECT table_name, row_key, 'missing_dataset' FROM keyed
        WHERE dataset_id NOT IN (SELECT id FROM survey_datasets)
        UNION SELECT table_name, row_key, 'missing_year' FROM keyed
        WHERE year_id NOT IN (SELECT id FROM survey_years)
        UNION SELECT table_name, row_key, 'missing_group' FROM keyed
        ANTI JOIN (SELECT *, id AS group_id FROM survey_groups)
             USING (dataset_id, year_id, group_id)
        WHERE group_id IS NOT NULL
        UNION SELECT table_name, row_key, 'missing_variable' FROM keyed
        ANTI JOIN (SELECT *, id AS variable_id FROM survey_variables)
             USING (dataset_id, year_id, variable_id)
        WHERE table_name = 'estimates'
        UNION SELECT table_name, row_key, 'missing_state' FROM keyed
        ANTI JOIN geo_states USING (dataset_id, year_id, state_fips) WHERE table_name = 'estimates'
        UNION SELECT table_name, row_key, 'missing_place' FROM keyed
        ANTI JOIN geo_places USING (dataset_id, year_id, state_fips, place_fips)
        WHERE table_name = 'estimates' AND place_fips IS NOT NULL
    )
    SELECT table_name, rule, row_key, count(*) AS n_rows
    FROM broken JOIN keyed USING (table_name, row_key) GROUP BY ALL
"""

_LATEST_VS_STORED_CTE = """
    latest AS (
        SELECT dataset_id, year_id, state_fips, county_fips, place_fips, variable_id,
               first(estimate ORDER BY response_id DESC, row_no, position) AS fetched
        FROM usable JOIN scopes USING (dataset_id, year) GROUP BY ALL
    ),
    compared AS (
        SELECT DISTINCT l.*, e.estimate AS stored
        FROM latest l
        LEFT JOIN estimates e
               ON e.dataset_id = l.dataset_id AND e.year_id = l.year_id
              AND e.variable_id = l.variable_id AND e.state_fips = l.state_fips
              AND e.county_fips IS NOT DISTINCT FROM l.county_fips
              AND e.place_fips IS NOT DISTINCT FROM l.place_fips
    )
"""

REVISED_ESTIMATES = f"""
    WITH {DECODED_LOG_CTE},
    usable AS (SELECT * FROM cells WHERE kind = 'estimates' AND estimate IS NOT NULL),
    {_LATEST_VS_STORED_CTE}
    SELECT * EXCLUDE (fetched, stored), if(stored IS NULL, 'inserted', 'updated') AS action,
           stored AS old_estimate, fetched AS new_estimate
    FROM compared WHERE stored IS DISTINCT FROM fetched
"""

ESTIMATES_WITH_NEW_MARGINS = f"""
    WITH {DECODED_LOG_CTE},
    usable AS (
        SELECT * REPLACE (variable_id[:-2] || 'E' AS variable_id) FROM cells
        WHERE kind = 'margins' AND estimate >= 0 AND ends_with(variable_id, 'M')
    ),
    {_LATEST_VS_STORED_CTE}
    SELECT * EXCLUDE (fetched, stored), stored AS estimate, fetched AS margin_of_error
    FROM compared WHERE stored IS NOT NULL
"""

ZEROED_INCOMES = """
    SELECT * REPLACE (0::DOUBLE AS estimate, NULL::DOUBLE AS margin_of_error) FROM estimates e
    WHERE variable_id = 'B19013_001E' AND e.estimate = -666666666 AND county_fips IS NULL
"""

INCOME_BRACKET_ROWS = """
    SELECT DISTINCT * FROM estimates
    WHERE dataset_id = 'acs5' AND group_id = 'B19001' AND county_fips IS NULL
    ORDER BY year_id, state_fips, place_fips NULLS FIRST, variable_id
"""

HIGH_INCOME_PLACES = """
    SELECT dataset_id, year_id, state_fips, count(DISTINCT place_fips) AS n_places,
           count(DISTINCT place_fips) FILTER (contains(place_name, '''')) AS n_marked,
           max(estimate) AS top_estimate
    FROM estimates NATURAL JOIN geo_places
    WHERE variable_id = 'B19013_001E' AND estimate >= 75000
    GROUP BY ALL
"""

MARGIN_OUTCOMES = f"""
    WITH {DECODED_LOG_CTE},
    asked AS (
        SELECT DISTINCT dataset_id, year, state_fips, county_fips, place_fips, group_id,
               variable_id[:-2] || 'M' AS margin_id
        FROM estimates NATURAL JOIN scopes WHERE margin_of_error IS NULL AND variable_id LIKE '%E'
    ),
    answers AS (
        SELECT (dataset_id, year, state_fips, county_fips, place_fips, variable_id) AS figure,
               first(estimate ORDER BY response_id DESC, row_no, position)
                   FILTER (estimate >= 0) AS margin_of_error
        FROM cells WHERE kind = 'margins' GROUP BY figure
    )
    SELECT asked.* EXCLUDE (margin_id),
           ceil(row_number() OVER (
               PARTITION BY dataset_id, year, state_fips, county_fips, place_fips, group_id
               ORDER BY margin_id) / 50)::INT AS batch_no,
           margin_id,
           CASE WHEN margin_of_error IS NOT NULL THEN 'filled'
                WHEN figure IS NULL THEN 'unanswered' ELSE 'rejected' END AS outcome,
           margin_of_error
    FROM asked
    LEFT JOIN answers ON figure = (dataset_id, year, state_fips, county_fips, place_fips, margin_id)
"""
