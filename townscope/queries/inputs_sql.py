"""DuckDB common table expressions (CTEs) shared by the other `*_sql` modules."""

# `vetted` holds deduplicated responses with a `good` validity flag;
# `pages`, `entries` and `cells` hold the content parsed from the valid responses.
DECODED_LOG_CTE = r"""
    logged AS (
        SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM api_responses
    ),
    vetted AS (
        SELECT *, coalesce(status = 200 AND CASE
            WHEN kind = 'years' THEN body IS NOT NULL
            WHEN year IS NULL THEN false
            WHEN kind = 'groups' THEN json_type(doc, '$.groups') = 'ARRAY'
                AND list_has_all(['OBJECT'], json_type(doc, '$.groups[*]'))
            WHEN kind = 'variables' THEN group_id IS NOT NULL
                AND json_type(doc, '$.variables') = 'OBJECT'
                AND list_has_all(['OBJECT'], json_type(doc, '$.variables.*'))
            WHEN kind != 'states' AND state_fips IS NULL THEN false
            WHEN kind IN ('states', 'counties', 'places')
              OR kind IN ('estimates', 'margins', 'statewide') AND variable_ids IS NOT NULL
            THEN json_type(doc) = 'ARRAY'
                AND list_has_all(['ARRAY'], json_type(doc, '$[*]'))
                AND NOT list_has_any(['ARRAY', 'OBJECT', 'BOOLEAN'], json_type(doc, '$[*][*]'))
            END, false) AS good
        FROM logged
    ),
    page_headings AS (
        SELECT response_id, dataset_id, good,
               regexp_extract_all(body, '(?is)<h1\b[^>]*>(.*?)</h1>', 1) AS headings
        FROM vetted WHERE kind = 'years'
    ),
    page_ranges AS (
        SELECT *, regexp_extract(
            regexp_replace(array_to_string(headings, '|'), '<[^>]*>', '', 'g'),
            '\( *(\d{1,4}) *- *(\d{1,4}) *\)', ['low', 'high']) AS span
        FROM page_headings
    ),
    pages AS (
        SELECT *, CASE WHEN good THEN
            generate_series(try_cast(span.low AS INT), try_cast(span.high AS INT))::INT[]
        END AS years
        FROM page_ranges
    ),
    grids AS (
        SELECT * EXCLUDE (body, doc), from_json(doc, '[["VARCHAR"]]')[2:] AS grid
        FROM vetted WHERE good AND kind NOT IN ('years', 'groups', 'variables')
    ),
    data_rows AS (
        SELECT * EXCLUDE (grid), unnest(grid) AS items, generate_subscripts(grid, 1)::INT AS row_no
        FROM grids
    ),
    objects AS (
        SELECT response_id, kind, dataset_id, year, group_id, unnest(listed) AS object,
               unnest(json_keys(doc, '$.variables')) AS id,
               generate_subscripts(listed, 1)::INT AS position
        FROM (
            SELECT *, if(kind = 'groups', doc -> '$.groups[*]', doc -> '$.variables.*') AS listed
            FROM vetted WHERE good AND kind IN ('groups', 'variables')
        )
    ),
    all_entries AS (
        SELECT response_id, position, kind, dataset_id, year, group_id,
               coalesce(nullif(object ->> 'id', ''), object ->> 'name') AS id,
               coalesce(nullif(object ->> 'purpose', ''), object ->> 'description') AS text,
               coalesce((object ->> 'variables_count')::INT, 0) AS variables_count
        FROM objects WHERE kind = 'groups'
        UNION ALL BY NAME
        SELECT * EXCLUDE (object), object ->> 'label' AS text FROM objects WHERE kind = 'variables'
        UNION ALL BY NAME
        SELECT response_id, row_no AS position, kind, dataset_id, year, state_fips,
               items[1] AS text,
               items[CASE kind WHEN 'states' THEN 2 WHEN 'places' THEN 3 ELSE -1 END] AS digits
        FROM data_rows WHERE kind IN ('states', 'counties', 'places')
    ),
    entries AS (
        SELECT *, try_cast(digits AS BIGINT) AS code FROM all_entries
        WHERE (id != '' OR regexp_full_match(digits, '[0-9]{1,18}')) AND length(text) <= 255
          AND (kind != 'variables' OR (starts_with(id, group_id) AND ends_with(id, 'E')))
    ),
    raw_cells AS (
        SELECT *, items[position] AS raw
        FROM (
            SELECT *, unnest(variable_ids) AS variable_id,
                   generate_subscripts(variable_ids, 1)::INT AS position
            FROM data_rows
        )
        WHERE variable_id IS NOT NULL
    ),
    cells AS (
        SELECT *, CASE WHEN regexp_full_match(raw, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                        AND isfinite(try_cast(raw AS DOUBLE))
                       THEN try_cast(raw AS DOUBLE) END AS estimate
        FROM raw_cells
    ),
    first_figures AS (
        SELECT * FROM cells WHERE kind = 'estimates' AND estimate IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY dataset_id, year, state_fips, county_fips, place_fips, variable_id
            ORDER BY response_id, row_no, position) = 1
    ),
    scopes AS (SELECT id AS year_id, dataset_id, year FROM survey_years)
"""

# `full_estimates` is the denormalized table without ids; `facts` filters it to place-level rows.
NAMED_FACTS_CTE = """
    full_estimates AS (
        SELECT e.dataset_id, d.code AS dataset_code, e.year_id, y.year,
               e.group_id, g.description AS group_description,
               e.variable_id, v.description AS variable_description,
               e.state_fips, s.state_name, e.county_fips, c.county_name, e.place_fips, p.place_name,
               e.estimate, e.margin_of_error
        FROM (SELECT DISTINCT * FROM estimates) e
        JOIN geo_states s USING (dataset_id, year_id, state_fips)
        LEFT JOIN geo_counties c USING (dataset_id, year_id, state_fips, county_fips)
        LEFT JOIN geo_places p USING (dataset_id, year_id, state_fips, place_fips)
        JOIN survey_datasets d ON d.id = e.dataset_id
        JOIN survey_years y ON y.id = e.year_id
        JOIN survey_groups g
          ON g.id = e.group_id AND g.dataset_id = e.dataset_id AND g.year_id = e.year_id
        JOIN survey_variables v
          ON v.id = e.variable_id AND v.dataset_id = e.dataset_id AND v.year_id = e.year_id
    ),
    facts AS (SELECT * FROM full_estimates WHERE place_fips IS NOT NULL)
"""

IS_COUNT_FEATURE = """
    feature[:6] IN ('B09010', 'B14006', 'B14007', 'B17001') AND feature[8:10] <= '028'
"""

# The place matrix unpivoted to long format: raw, cleaned, per capita, and standardized.
MATRIX_CELLS_CTE = f"""
    stored_cells AS (
        SELECT place_fips, state_fips, upper(name) AS feature, value
        FROM place_matrix
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (place_fips, state_fips))))
    ),
    clean_cells AS (
        SELECT * REPLACE (if(isfinite(value) AND value != -666666666, value, 0) AS value)
        FROM stored_cells
    ),
    rates AS (
        SELECT place_fips, state_fips, feature,
               if({IS_COUNT_FEATURE}, coalesce(value / nullif(population, 0), 0), value) AS value
        FROM clean_cells
        JOIN (SELECT place_fips, state_fips, value AS population
              FROM clean_cells WHERE feature = 'B01003_001E') USING (place_fips, state_fips)
    ),
    z_scores AS (
        SELECT place_fips, state_fips, feature,
               if(min(value) OVER whole = max(value) OVER whole, 0,
                  (value - avg(value) OVER whole) / stddev_pop(value) OVER whole) AS z
        FROM rates WINDOW whole AS (PARTITION BY feature)
    )
"""
