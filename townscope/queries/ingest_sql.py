"""DuckDB reference SQL defining the expected results of the ingest queries."""

from townscope.queries.inputs_sql import DECODED_LOG_CTE

_WANTED_GROUPS = """
    ('B01003', 'B09010', 'B14006', 'B14007', 'B15003', 'B17001', 'B19001', 'B19013', 'B19301',
     'B25001', 'B25002', 'B25010', 'B25064', 'B25070', 'B25077')
"""

_AVAILABLE_ENTRIES_CTE = f"""
    {DECODED_LOG_CTE},
    offers AS (
        SELECT * FROM entries
        QUALIFY row_number() OVER (
            PARTITION BY kind, dataset_id, year, id, code, if(kind = 'variables', group_id, NULL),
                         if(kind = 'states', NULL, state_fips)
            ORDER BY response_id, position) = 1
    ),
    offered_groups AS (
        SELECT dataset_id, year, id AS group_id, text AS group_description, variables_count
        FROM offers WHERE kind = 'groups' AND id IN {_WANTED_GROUPS}
    ),
    offered_variables AS (
        SELECT dataset_id, year, group_id, id AS variable_id, text AS variable_description
        FROM offers WHERE kind = 'variables'
    ),
    offered_states AS (
        SELECT dataset_id, year, code AS state_fips, text AS state_name
        FROM offers WHERE kind = 'states'
    ),
    offered_counties AS (
        SELECT dataset_id, year, state_fips, code AS county_fips, text AS county_name
        FROM offers WHERE kind = 'counties'
    ),
    offered_places AS (
        SELECT dataset_id, year, state_fips, code AS place_fips, text AS place_name
        FROM offers WHERE kind = 'places'
    ),
    offered_estimates AS (
        SELECT dataset_id, year, state_fips, county_fips, place_fips, variable_id, estimate
        FROM first_figures WHERE county_fips IS NULL
    )
"""

INGESTED_ESTIMATES = f"""
    WITH {_AVAILABLE_ENTRIES_CTE}
    SELECT dataset_id, year, state_fips, state_name, place_fips, place_name,
           split_part(variable_id, '_', 1) AS group_id, variable_id, variable_description, estimate
    FROM offered_estimates NATURAL JOIN offered_places NATURAL JOIN offered_states
         NATURAL JOIN offered_variables NATURAL JOIN offered_groups
    WHERE dataset_id = 'acs5' AND year IN (2019, 2024)
"""

RESUMED_KEY_COUNTS = f"""
    WITH {_AVAILABLE_ENTRIES_CTE},
    releases AS (
        SELECT dataset_id, year, year_id, coalesce(COLUMNS('_ingested'), false)
        FROM scopes LEFT JOIN ingest_checkpoints USING (dataset_id, year)
    ),
    groups_after AS (
        SELECT dataset_id, year_id, id AS group_id FROM survey_groups
        UNION SELECT dataset_id, year_id, group_id
        FROM offered_groups NATURAL JOIN releases WHERE NOT groups_ingested
    ),
    variables_after AS (
        SELECT dataset_id, year_id, id AS variable_id FROM survey_variables
        UNION SELECT dataset_id, year_id, variable_id
        FROM offered_variables NATURAL JOIN releases NATURAL JOIN groups_after
        WHERE NOT variables_ingested
    ),
    states_after AS (
        SELECT dataset_id, year_id, state_fips FROM geo_states
        UNION SELECT dataset_id, year_id, state_fips
        FROM offered_states NATURAL JOIN releases WHERE NOT geography_ingested
    ),
    counties_after AS (
        SELECT dataset_id, year_id, state_fips, county_fips FROM geo_counties
        UNION SELECT dataset_id, year_id, state_fips, county_fips
        FROM offered_counties NATURAL JOIN releases NATURAL JOIN states_after
        WHERE NOT geography_ingested
    ),
    places_after AS (
        SELECT dataset_id, year_id, state_fips, place_fips FROM geo_places
        UNION SELECT dataset_id, year_id, state_fips, place_fips
        FROM offered_places NATURAL JOIN releases NATURAL JOIN states_after
        WHERE NOT geography_ingested
    ),
    estimates_after AS (
        SELECT dataset_id, year_id, state_fips, county_fips, place_fips, variable_id FROM estimates
        UNION SELECT dataset_id, year_id, state_fips, county_fips, place_fips, variable_id
        FROM offered_estimates NATURAL JOIN releases NATURAL JOIN places_after
             NATURAL JOIN variables_after
        WHERE NOT estimates_ingested
    ),
    counted(dataset_id, year_id, table_name, earlier) AS (
        SELECT dataset_id, year_id, 'groups', true FROM survey_groups
        UNION ALL SELECT dataset_id, year_id, 'variables', true FROM survey_variables
        UNION ALL SELECT dataset_id, year_id, 'states', true FROM geo_states
        UNION ALL SELECT dataset_id, year_id, 'counties', true FROM geo_counties
        UNION ALL SELECT dataset_id, year_id, 'places', true FROM geo_places
        UNION ALL SELECT dataset_id, year_id, 'estimates', true
        FROM (SELECT DISTINCT * FROM estimates)
        UNION ALL SELECT dataset_id, year_id, 'groups', false FROM groups_after
        UNION ALL SELECT dataset_id, year_id, 'variables', false FROM variables_after
        UNION ALL SELECT dataset_id, year_id, 'states', false FROM states_after
        UNION ALL SELECT dataset_id, year_id, 'counties', false FROM counties_after
        UNION ALL SELECT dataset_id, year_id, 'places', false FROM places_after
        UNION ALL SELECT dataset_id, year_id, 'estimates', false FROM estimates_after
    )
    SELECT dataset_id, year, table_name, skipped,
           count(*) FILTER (earlier) AS keys_before,
           count(*) FILTER (NOT earlier) - keys_before AS keys_added
    FROM (
        SELECT *,
            unnest(['groups', 'variables', 'states', 'counties', 'places', 'estimates'])
                AS table_name,
            unnest([groups_ingested, variables_ingested, geography_ingested, geography_ingested,
                    geography_ingested, estimates_ingested]) AS skipped
        FROM releases
    )
    LEFT JOIN counted USING (dataset_id, year_id, table_name)
    GROUP BY dataset_id, year, table_name, skipped
"""

LOADED_CATALOG = f"""
    WITH {_AVAILABLE_ENTRIES_CTE} SELECT * FROM offered_groups NATURAL LEFT JOIN offered_variables
"""

LOADED_GEOGRAPHY = f"""
    WITH {_AVAILABLE_ENTRIES_CTE}
    SELECT dataset_id, year, 'state' AS level, state_fips, state_fips AS fips, state_name AS name
    FROM offered_states
    UNION ALL SELECT dataset_id, year, 'county', state_fips, county_fips, county_name
    FROM offered_counties NATURAL JOIN offered_states
    UNION ALL SELECT dataset_id, year, 'place', state_fips, place_fips, place_name
    FROM offered_places NATURAL JOIN offered_states
"""

LOADED_ESTIMATES = f"""
    WITH {DECODED_LOG_CTE}
    SELECT dataset_id, year, state_fips, county_fips, place_fips, variable_id,
           split_part(variable_id, '_', 1) AS group_id, estimate
    FROM first_figures
"""

STATEWIDE_ESTIMATES = f"""
    WITH {DECODED_LOG_CTE},
    placed AS (
        SELECT * REPLACE (try_cast(items[len(variable_ids) + 2] AS BIGINT) AS place_fips) FROM cells
        WHERE kind = 'statewide' AND estimate IS NOT NULL
          AND regexp_full_match(items[len(variable_ids) + 2], '[0-9]{{1,18}}')
    )
    SELECT dataset_id, year, state_fips, place_fips, variable_id,
           first(estimate ORDER BY response_id, row_no, position) AS estimate
    FROM placed GROUP BY ALL
"""

QUARANTINED_CELLS = f"""
    WITH {DECODED_LOG_CTE}
    SELECT response_id, row_no, position, variable_id, raw,
           CASE WHEN len(items) < position THEN 'short_row'
                WHEN raw IS NULL THEN 'null_value' ELSE 'not_numeric' END AS reason
    FROM cells WHERE kind = 'estimates' AND estimate IS NULL
"""

REPLAYED_CALLS = f"""
    WITH {DECODED_LOG_CTE},
    tries AS (
        SELECT * FROM vetted
        QUALIFY row_number() OVER (PARTITION BY call_id, attempt ORDER BY response_id) = 1
    ),
    calls AS (
        SELECT call_id,
               coalesce(min(attempt) FILTER (good AND attempt BETWEEN 1 AND 5), 5) AS attempt
        FROM tries GROUP BY call_id
    )
    SELECT call_id, coalesce(good, false) AS ok, attempt AS attempts, response_id, status, body,
           0.5 * (pow(2, attempt - 1) - 1) AS backoff_seconds
    FROM calls LEFT JOIN tries USING (call_id, attempt)
"""

RELEASE_PAGE_YEARS = f"""
    WITH {DECODED_LOG_CTE}
    SELECT response_id,
           CASE WHEN NOT good THEN 'failed' WHEN len(headings) = 0 THEN 'no_heading'
                WHEN years IS NULL THEN 'no_range' ELSE 'ok' END AS outcome,
           coalesce(years, []) AS years
    FROM pages
"""

REGISTERED_YEARS = f"""
    WITH {DECODED_LOG_CTE},
    fresh AS (
        SELECT dataset_id, unnest(years) AS year FROM pages
        WHERE dataset_id IN (SELECT id FROM survey_datasets)
        EXCEPT SELECT dataset_id, year FROM survey_years
    )
    SELECT *, false AS added FROM survey_years
    UNION ALL
    SELECT (SELECT max(id) FROM survey_years) + row_number() OVER (ORDER BY dataset_id, year),
           dataset_id, year, true
    FROM fresh
"""

GROUP_LIST_ENTRIES = f"""
    WITH {DECODED_LOG_CTE}
    SELECT response_id, position, dataset_id, year, id AS group_id, text AS description,
           variables_count, coalesce(id IN {_WANTED_GROUPS}, false) AS wanted
    FROM all_entries WHERE kind = 'groups'
"""

NESTED_GEOGRAPHY = """
    SELECT dataset_id, year_id, state_fips, state_name,
           coalesce(counties, []) AS counties, coalesce(places, []) AS places
    FROM geo_states
    NATURAL LEFT JOIN (
        SELECT dataset_id, year_id, state_fips,
               list(struct_pack(county_fips, county_name) ORDER BY county_fips) AS counties
        FROM geo_counties GROUP BY ALL)
    NATURAL LEFT JOIN (
        SELECT dataset_id, year_id, state_fips,
               list(struct_pack(place_fips, place_name) ORDER BY place_fips) AS places
        FROM geo_places GROUP BY ALL)
"""

UPDATED_CHECKPOINTS = f"""
    WITH {DECODED_LOG_CTE},
    calls AS (
        SELECT dataset_id, year, call_id, bool_or(good) AS good,
               if(kind IN ('states', 'counties', 'places'), 'geography', kind) AS stage
        FROM vetted WHERE year IS NOT NULL GROUP BY ALL
    ),
    stages AS (
        SELECT dataset_id, year, stage, bool_and(good) AS done, false AS stored
        FROM calls GROUP BY ALL
        UNION ALL SELECT dataset_id, year, '', false, false FROM survey_years
        UNION ALL SELECT dataset_id, year, replace(flag, '_ingested', ''), done, true
        FROM ingest_checkpoints UNPIVOT (done FOR flag IN (COLUMNS('_ingested')))
    )
    SELECT dataset_id, year, NOT bool_or(stored) AS created,
           bool_or(done AND stage = 'groups') AS groups_ingested,
           bool_or(done AND stage = 'variables') AS variables_ingested,
           bool_or(done AND stage = 'geography') AS geography_ingested,
           bool_or(done AND stage = 'estimates') AS estimates_ingested,
           CASE WHEN NOT groups_ingested THEN 'groups'
                WHEN NOT variables_ingested THEN 'variables'
                WHEN NOT geography_ingested THEN 'geography'
                WHEN NOT estimates_ingested THEN 'estimates' END AS next_stage
    FROM stages GROUP BY dataset_id, year
"""

_BATCHES_CTE = """
    batches AS (
        SELECT dataset_id, year_id, year, group_id, batch_no, count(*)::INT AS n_variables,
               format('https://survey.example/data/{}/acs/{}?get={}',
                      year, dataset_id, string_agg(id, ',' ORDER BY id)) AS address
        FROM (
            SELECT *, ceil(row_number() OVER (
                PARTITION BY dataset_id, year_id, group_id ORDER BY id) / 50)::INT AS batch_no
            FROM survey_variables
        )
        NATURAL JOIN (SELECT id AS year_id, dataset_id, year FROM survey_years)
        GROUP BY dataset_id, year_id, year, group_id, batch_no
    )
"""

ESTIMATE_REQUESTS = f"""
    WITH {_BATCHES_CTE},
    areas AS (
        SELECT dataset_id, year_id, 'place' AS level, state_fips, place_fips AS fips FROM geo_places
        UNION ALL SELECT dataset_id, year_id, 'county', state_fips, county_fips FROM geo_counties
    )
    SELECT dataset_id, year, level, state_fips, fips, group_id, batch_no, n_variables,
           address || printf(if(level = 'place', '&for=place:%05d', '&for=county:%03d'), fips)
                   || printf('&in=state:%02d', state_fips) AS url
    FROM areas NATURAL JOIN batches
"""

STATEWIDE_REQUESTS = f"""
    WITH {_BATCHES_CTE}
    SELECT dataset_id, year, state_fips, group_id, batch_no, n_variables, count(*) AS n_places,
           address || printf('&for=place:*&in=state:%02d', state_fips) AS url
    FROM geo_places NATURAL JOIN batches GROUP BY ALL
"""

BACKFILL_SCHEDULE = """
    WITH missing AS (
        SELECT *, ceil(row_number() OVER (
            PARTITION BY dataset_id, year, state_fips, place_fips, group_id
            ORDER BY variable_id) / 50)::INT AS batch_no
        FROM geo_places
        NATURAL JOIN (SELECT id AS year_id, dataset_id, year FROM survey_years)
        NATURAL JOIN (SELECT id AS variable_id, group_id, dataset_id, year_id FROM survey_variables)
        ANTI JOIN estimates USING (dataset_id, year_id, state_fips, place_fips, variable_id)
    ),
    batches AS (
        SELECT dataset_id, year, state_fips, place_fips, group_id, batch_no,
               list(variable_id ORDER BY variable_id) AS variable_ids
        FROM missing GROUP BY ALL
    )
    SELECT row_number() OVER whole AS request_no,
           ceil(row_number() OVER whole / 500)::BIGINT AS day_no, *
    FROM batches
    WINDOW whole AS (ORDER BY dataset_id, year, state_fips, place_fips, group_id, batch_no)
"""

BACKFILLED_ESTIMATES = f"""
    WITH {_AVAILABLE_ENTRIES_CTE}
    SELECT place_fips, state_fips, county_fips, variable_id,
           split_part(variable_id, '_', 1) AS group_id,
           estimate, NULL::DOUBLE AS margin_of_error, dataset_id, year_id
    FROM offered_estimates NATURAL JOIN scopes NATURAL JOIN geo_places
    NATURAL JOIN (SELECT id AS variable_id, dataset_id, year_id FROM survey_variables)
    ANTI JOIN estimates USING (dataset_id, year_id, state_fips, place_fips, variable_id)
"""

AVAILABLE_RELEASE_ESTIMATES_WITH_LINEAGE = f"""
    WITH {_AVAILABLE_ENTRIES_CTE},
    releases AS (
        SELECT DISTINCT dataset_id, unnest(years) AS year FROM pages
        WHERE dataset_id IN ('acs1', 'acs5')
    ),
    kept_variables AS (
        SELECT DISTINCT dataset_id, year, variable_id FROM offered_variables
        NATURAL JOIN (SELECT dataset_id, year, id AS group_id FROM offers WHERE kind = 'groups')
    ),
    margins AS (
        SELECT dataset_id, year, state_fips, place_fips, variable_id[:-2] || 'E' AS variable_id,
               first(estimate ORDER BY response_id DESC, row_no, position) AS margin_of_error
        FROM cells
        WHERE kind = 'margins' AND county_fips IS NULL AND estimate >= 0 AND variable_id LIKE '%M'
        GROUP BY ALL
    ),
    figures AS (
        SELECT dataset_id, year, variable_id, state_fips, place_fips, estimate, margin_of_error,
               response_id
        FROM first_figures
        JOIN offered_places USING (dataset_id, year, state_fips, place_fips)
        JOIN offered_states USING (dataset_id, year, state_fips)
        LEFT JOIN margins USING (dataset_id, year, state_fips, place_fips, variable_id)
        WHERE county_fips IS NULL
    )
    FROM releases NATURAL LEFT JOIN kept_variables NATURAL LEFT JOIN figures
"""
