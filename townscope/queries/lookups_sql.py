"""DuckDB reference SQL defining the expected results of the lookup queries."""

from townscope.queries.inputs_sql import DECODED_LOG_CTE

_REQUESTS_CTE = f"""
    {DECODED_LOG_CTE},
    requests AS (
        SELECT *, CASE WHEN dataset_id IN (SELECT id FROM survey_datasets)
                       THEN if(year_id IS NULL, 'unknown_year', NULL)
                       ELSE 'unknown_dataset' END AS error
        FROM (SELECT DISTINCT * EXCLUDE (code, frequency) FROM lookup_requests)
        LEFT JOIN scopes USING (dataset_id, year)
    ),
    stored(kind, dataset_id, year_id, state_fips, code, text) AS (
        SELECT 'states', dataset_id, year_id, NULL, state_fips, state_name FROM geo_states
        UNION ALL
        SELECT 'counties', dataset_id, year_id, state_fips, county_fips, county_name
        FROM geo_counties
        UNION ALL
        SELECT 'places', dataset_id, year_id, state_fips, place_fips, place_name FROM geo_places
    ),
    known AS (
        SELECT *, 'stored' AS source
        FROM (FROM stored
              UNION ALL BY NAME SELECT *, 'groups' AS kind FROM survey_groups
              UNION ALL BY NAME SELECT *, 'variables' AS kind FROM survey_variables)
        NATURAL JOIN scopes
        UNION ALL BY NAME SELECT *, 'fetched' AS source FROM entries
    )
"""

DATASET_REQUEST_OUTCOMES = """
    SELECT request_id, new_id,
           CASE WHEN new_id IS NULL THEN 'invalid'
                WHEN new_id IN (SELECT id FROM survey_datasets) THEN 'exists'
                WHEN request_id > min(request_id) OVER (PARTITION BY new_id) THEN 'exists'
                ELSE 'created' END AS outcome
    FROM (
        SELECT DISTINCT request_id,
               if(frequency IN ('1', '5') AND length(code) < 255, code || frequency, NULL) AS new_id
        FROM lookup_requests WHERE route = 'datasets'
    )
"""

YEAR_LOOKUP_RESULTS = f"""
    WITH {_REQUESTS_CTE}
    SELECT request_id,
           CASE WHEN held IS NOT NULL THEN 'stored'
                WHEN offered IS NOT NULL THEN 'fetched' ELSE 'not_found' END AS outcome,
           coalesce(held, offered, []) AS years
    FROM requests
    NATURAL LEFT JOIN (
        SELECT dataset_id, list(year ORDER BY year) AS held FROM survey_years GROUP BY ALL)
    NATURAL LEFT JOIN (
        SELECT dataset_id, arg_max(years, response_id) AS offered
        FROM pages WHERE years IS NOT NULL GROUP BY ALL)
    WHERE route = 'years'
"""

GROUP_LOOKUP_RESULTS = f"""
    WITH {_REQUESTS_CTE},
    answers AS (
        SELECT request_id, coalesce(error, source, 'not_found') AS outcome, id
        FROM requests r
        LEFT JOIN known k ON error IS NULL AND kind = 'groups'
                         AND k.dataset_id = r.dataset_id AND k.year = r.year
        WHERE route = 'groups'
        QUALIFY rank() OVER (PARTITION BY request_id ORDER BY source DESC) = 1
    )
    SELECT request_id, outcome, list_sort(list_distinct(list(id))) AS group_ids,
           count(DISTINCT id) AS n_groups
    FROM answers GROUP BY ALL
"""

VARIABLE_LOOKUP_RESULTS = f"""
    WITH {_REQUESTS_CTE},
    asking AS (
        SELECT *, EXISTS (
            SELECT 1 FROM entries e
            WHERE kind = 'groups' AND e.id = r.group_id
              AND e.dataset_id = r.dataset_id AND e.year = r.year) AS on_offer
        FROM requests r WHERE route = 'variables'
    ),
    answers AS (
        SELECT request_id, id,
               coalesce(error, source, if(on_offer, 'not_found', 'unknown_group')) AS outcome
        FROM asking r
        LEFT JOIN known k ON error IS NULL AND kind = 'variables' AND k.group_id = r.group_id
                         AND k.dataset_id = r.dataset_id AND k.year = r.year
                         AND (source = 'stored' OR on_offer)
        QUALIFY rank() OVER (PARTITION BY request_id ORDER BY source DESC) = 1
    )
    SELECT request_id, outcome, list_sort(list_distinct(list(id))) AS variable_ids,
           count(DISTINCT id) AS n_variables
    FROM answers GROUP BY ALL
"""

STATE_LOOKUP_RESULTS = f"""
    WITH {_REQUESTS_CTE}
    SELECT request_id, coalesce(error, source, 'not_found') AS outcome,
           code AS state_fips, text AS state_name
    FROM requests r
    LEFT JOIN known k ON error IS NULL AND kind = 'states' AND coalesce(area_name, text) = text
                     AND k.dataset_id = r.dataset_id AND k.year = r.year
    WHERE route = 'states'
    QUALIFY rank() OVER (PARTITION BY request_id ORDER BY source DESC) = 1
        AND row_number() OVER (
            PARTITION BY request_id, source, code ORDER BY response_id, position) = 1
"""

_AREA_LOOKUP_CTE = f"""
    {_REQUESTS_CTE},
    resolved AS (
        SELECT * REPLACE (CASE
            WHEN error IS NOT NULL THEN NULL
            WHEN regexp_full_match(state_text, '[0-9]{{1,18}}') THEN try_cast(state_text AS BIGINT)
            ELSE (SELECT first(code ORDER BY source DESC, code) FROM known k
                  WHERE kind = 'states' AND text = state_text
                    AND k.dataset_id = r.dataset_id AND k.year = r.year)
            END AS state_fips)
        FROM requests r WHERE route IN ('counties', 'places')
    ),
    answers AS (
        SELECT request_id, route, r.state_fips, code,
               coalesce(error, source,
                        if(r.state_fips IS NULL, 'unknown_state', 'not_found')) AS outcome
        FROM resolved r
        LEFT JOIN known k ON kind = route AND coalesce(area_name, text) = text
                         AND k.dataset_id = r.dataset_id AND k.year = r.year
                         AND k.state_fips = r.state_fips
        QUALIFY rank() OVER (PARTITION BY request_id ORDER BY source DESC) = 1
    )
"""

COUNTY_LOOKUP_RESULTS = f"""
    WITH {_AREA_LOOKUP_CTE}
    SELECT request_id, outcome, state_fips,
           count(DISTINCT code) AS n_matches, min(code) AS first_county_fips
    FROM answers WHERE route = 'counties' GROUP BY ALL
"""

PLACE_LOOKUP_RESULTS = f"""
    WITH {_AREA_LOOKUP_CTE}
    SELECT request_id, outcome, state_fips,
           count(DISTINCT code) AS n_matches, min(code) AS first_place_fips
    FROM answers WHERE route = 'places' GROUP BY ALL
"""

ESTIMATE_LOOKUP_RESULTS = f"""
    WITH {_REQUESTS_CTE},
    asked AS (
        SELECT *, unnest(list_distinct(variable_ids)) AS variable_id FROM requests
        WHERE route = 'estimates' AND error IS NULL AND state_fips IS NOT NULL
          AND (county_fips IS NULL OR place_fips IS NULL)
    )
    SELECT request_id, a.variable_id,
           if(count(e.estimate) OVER request > 0, 'stored', 'fetched') AS source,
           if(count(e.estimate) OVER request > 0, e.estimate, f.estimate) AS estimate
    FROM asked a
    LEFT JOIN (SELECT DISTINCT * FROM estimates WHERE county_fips IS NULL) e
         USING (dataset_id, year_id, state_fips, place_fips, variable_id)
    LEFT JOIN first_figures f
           ON f.dataset_id = a.dataset_id AND f.year = a.year AND f.variable_id = a.variable_id
          AND f.state_fips = a.state_fips AND f.county_fips IS NOT DISTINCT FROM a.county_fips
          AND f.place_fips IS NOT DISTINCT FROM a.place_fips
    WINDOW request AS (PARTITION BY request_id)
"""

ESTIMATE_REQUEST_ERRORS = f"""
    WITH {_REQUESTS_CTE}
    SELECT request_id, CASE
        WHEN coalesce(list_count(variable_ids), 0) = 0 THEN 'no_variables'
        WHEN coalesce(state_fips, county_fips, place_fips) IS NULL THEN 'no_geography'
        WHEN state_fips IS NULL THEN 'state_required'
        WHEN county_fips IS NOT NULL AND place_fips IS NOT NULL THEN 'county_and_place'
        WHEN error IS NOT NULL THEN error
        WHEN NOT list_has_all(coalesce(held, []), [split_part(v, '_', 1) FOR v IN variable_ids])
            THEN 'unknown_group' END AS error
    FROM requests
    NATURAL LEFT JOIN (SELECT dataset_id, year_id, list(id) AS held FROM survey_groups GROUP BY ALL)
    WHERE route = 'estimates'
"""

CATALOG_MEMBERS = """
    WITH tree AS (
        SELECT d.id AS dataset_id, code, year, g.id AS group_id, v.id AS variable_id
        FROM survey_datasets d
        LEFT JOIN survey_years y ON y.dataset_id = d.id
        LEFT JOIN survey_groups g ON g.dataset_id = d.id AND g.year_id = y.id
        LEFT JOIN survey_variables v
               ON v.dataset_id = d.id AND v.year_id = y.id AND v.group_id = g.id
    ),
    edges(level, dataset_id, code, year, group_id, member) AS (
        SELECT 'dataset', dataset_id, code, NULL, NULL, year::VARCHAR FROM tree
        UNION SELECT 'year', dataset_id, code, year, NULL, group_id FROM tree WHERE year IS NOT NULL
        UNION SELECT 'group', * FROM tree WHERE group_id IS NOT NULL
    )
    SELECT * EXCLUDE (member), list_sort(list_distinct(list(member))) AS members,
           count(member) AS n_members
    FROM edges GROUP BY ALL
"""

DATASET_LOOKUP_RESULTS = """
    SELECT request_id, asked, id AS dataset_id, code, frequency
    FROM (SELECT DISTINCT request_id, coalesce(code, dataset_id) AS asked FROM lookup_requests)
    LEFT JOIN survey_datasets ON asked IN (id, code)
    WHERE asked IS NOT NULL
"""

REQUESTED_PLACE_ESTIMATES = """
    SELECT state_fips, place_fips, n_requests, dataset_id, year_id, county_fips, group_id,
           variable_id, estimate, margin_of_error
    FROM (
        SELECT state_fips, place_fips, count(DISTINCT request_id) AS n_requests FROM lookup_requests
        WHERE route = 'estimates' AND state_fips IS NOT NULL AND place_fips IS NOT NULL GROUP BY ALL
    )
    LEFT JOIN (SELECT DISTINCT * FROM estimates) USING (state_fips, place_fips)
"""

AREA_NAME_MATCHES = """
    WITH areas(route, dataset_id, year_id, state_fips, fips, name) AS (
        SELECT 'states', dataset_id, year_id, state_fips, state_fips, state_name FROM geo_states
        UNION ALL
        SELECT 'counties', dataset_id, year_id, state_fips, county_fips, county_name
        FROM geo_counties
        UNION ALL
        SELECT 'places', dataset_id, year_id, state_fips, place_fips, place_name FROM geo_places
    ),
    in_states AS (
        FROM areas
        NATURAL JOIN (SELECT id AS year_id, dataset_id, year FROM survey_years)
        LEFT JOIN geo_states USING (dataset_id, year_id, state_fips)
    ),
    requests AS (
        SELECT DISTINCT request_id, route, dataset_id, year, state_text, area_name
        FROM lookup_requests WHERE route IN ('states', 'counties', 'places') AND area_name NOT NULL
    ),
    matches AS (
        SELECT request_id, state_fips, fips, name, name = area_name AS is_exact
        FROM requests JOIN in_states USING (route, dataset_id, year)
        WHERE lower(rtrim(name, ' ')) = lower(rtrim(area_name, ' ')) AND CASE
            WHEN route = 'states' THEN true
            WHEN regexp_full_match(state_text, '[0-9]{1,18}')
            THEN try_cast(state_text AS BIGINT) = state_fips
            ELSE lower(rtrim(state_text, ' ')) = lower(rtrim(state_name, ' ')) END
    )
    FROM (SELECT request_id, route FROM requests) LEFT JOIN matches USING (request_id)
"""
