"""DuckDB reference SQL for the expected results of the report queries."""

from townscope.queries.inputs_sql import NAMED_FACTS_CTE

_REPORTS_CTE = f"""
    {NAMED_FACTS_CTE},
    places AS (SELECT state_name, count(DISTINCT place_fips) AS num_places FROM facts GROUP BY ALL),
    population AS (
        SELECT state_name, sum(estimate) AS total_population
        FROM facts WHERE variable_id = 'B01003_001E' GROUP BY ALL
    ),
    degrees AS (
        SELECT state_name,
               sum(if(variable_id LIKE 'B15003_02%', estimate, 0)) AS bachelors_or_higher,
               sum(if(variable_id = 'B01003_001E', estimate, 0)) AS total_population,
               bachelors_or_higher / nullif(total_population, 0) AS proportion_bachelors
        FROM facts WHERE variable_id LIKE 'B15003_02%' OR variable_id = 'B01003_001E'
        GROUP BY state_name
    ),
    housing AS (
        SELECT state_name, place_name,
               rent.estimate AS median_gross_rent, home.estimate AS median_home_value
        FROM facts rent JOIN facts home USING (state_name, place_name)
        WHERE rent.variable_id = 'B25064_001E' AND home.variable_id = 'B25077_001E'
        ORDER BY median_gross_rent, median_home_value, place_name, state_name LIMIT 25
    ),
    school_places AS (
        SELECT state_name, people.variable_id AS population_variable, hs.variable_id AS hs_variable,
               hs.estimate AS hs_attainment, people.estimate AS total_population,
               coalesce(hs.estimate / nullif(people.estimate, 0), 0) AS hs_attainment_proportion
        FROM facts people JOIN facts hs USING (state_name, place_name)
        WHERE people.variable_id = 'B01003_001E' AND hs.variable_id = 'B15003_017E'
    ),
    school_states AS (
        SELECT state_name, sum(hs_attainment) AS hs_attainment_total,
               sum(total_population) AS population_total,
               hs_attainment_total / nullif(population_total, 0) AS hs_attainment_proportion
        FROM school_places GROUP BY state_name
    )
"""

PLACES_PER_STATE = f"WITH {_REPORTS_CTE} SELECT * FROM places ORDER BY state_name"
POPULATION_BY_STATE = (
    f"WITH {_REPORTS_CTE} SELECT * FROM population ORDER BY state_name"
)
DEGREE_SHARES = (
    f"WITH {_REPORTS_CTE} SELECT * FROM degrees ORDER BY 4 DESC NULLS LAST, state_name"
)
LOWEST_RENTS = (
    f"WITH {_REPORTS_CTE} SELECT * FROM housing ORDER BY 3, 4, place_name, state_name"
)
HIGH_SCHOOL_SHARES_BY_PLACE = f"""
    WITH {_REPORTS_CTE} SELECT * EXCLUDE (state_name) FROM school_places ORDER BY 5 DESC
"""
HIGH_SCHOOL_SHARES_BY_STATE = f"""
    WITH {_REPORTS_CTE} SELECT * FROM school_states ORDER BY 4 NULLS FIRST, state_name
"""

REPORT_SUMMARY = f"""
    WITH {_REPORTS_CTE}
    SELECT 'housing' AS report, state_name, place_name,
           median_gross_rent AS value, median_home_value AS home_value
    FROM housing
    UNION ALL SELECT 'places', state_name, NULL, num_places, NULL FROM places
    UNION ALL SELECT 'population', state_name, NULL, total_population, NULL FROM population
    UNION ALL SELECT 'degrees', state_name, NULL, proportion_bachelors, NULL FROM degrees
    UNION ALL SELECT 'school_places', NULL, NULL, hs_attainment_proportion, NULL FROM school_places
    UNION ALL
    SELECT 'school_states', state_name, NULL, hs_attainment_proportion, NULL FROM school_states
"""

COSTLIEST_COUNTIES = """
    WITH usable AS (SELECT DISTINCT * FROM estimates WHERE place_fips IS NULL AND estimate >= 0)
    SELECT dataset_id, year_id,
           row_number() OVER (
               PARTITION BY dataset_id, year_id
               ORDER BY rent.estimate DESC, home.estimate DESC, state_fips, county_fips
           )::INT AS position,
           state_fips, county_fips, county_name,
           rent.estimate AS median_gross_rent, home.estimate AS median_home_value
    FROM usable rent
    JOIN usable home USING (dataset_id, year_id, state_fips, county_fips)
    LEFT JOIN geo_counties USING (dataset_id, year_id, state_fips, county_fips)
    WHERE rent.variable_id = 'B25064_001E' AND home.variable_id = 'B25077_001E'
    QUALIFY position <= 25
"""

AREA_COUNTS = """
    SELECT dataset_id, year_id, state_fips, state_name,
           count(DISTINCT county_fips) FILTER (place_fips IS NULL) AS n_counties,
           count(DISTINCT place_fips) AS n_places
    FROM geo_states NATURAL LEFT JOIN estimates GROUP BY ALL
"""

LOWEST_HIGH_SCHOOL_SHARES = """
    SELECT dataset_id, year_id,
           row_number() OVER (
               PARTITION BY dataset_id, year_id ORDER BY hs_share, state_fips, place_fips
           )::INT AS position,
           state_fips, place_fips, place_name, population, hs_share
    FROM (
        SELECT dataset_id, year_id, state_fips, place_fips,
               max(estimate) FILTER (variable_id = 'B01003_001E' AND estimate > 0) AS population,
               max(estimate) FILTER (variable_id = 'B15003_017E') / population AS hs_share
        FROM estimates WHERE place_fips IS NOT NULL AND estimate >= 0
        GROUP BY dataset_id, year_id, state_fips, place_fips
    )
    NATURAL LEFT JOIN geo_places
    WHERE hs_share IS NOT NULL
    QUALIFY position <= 25
"""

AREA_STATISTICS = """
    WITH areas AS (
        SELECT dataset_id, year_id, if(place_fips IS NULL, 'county', 'place') AS level, state_fips,
               coalesce(place_fips, county_fips) AS fips,
               sum(estimate) FILTER (variable_id = 'B01003_001E') AS population,
               sum(if(variable_id = 'B15003_017E', estimate, 0)) AS graduates,
               sum(if(variable_id SIMILAR TO 'B15003_02[2-5]E', estimate, 0)) AS degrees,
               sum(if(variable_id = 'B14006_002E', estimate, 0)) AS poor
        FROM (SELECT DISTINCT * FROM estimates)
        WHERE estimate >= 0 AND fips IS NOT NULL
        GROUP BY ALL HAVING population IS NOT NULL
    )
    SELECT dataset_id, year_id, level, state_fips, fips, population,
           graduates / nullif(population, 0) AS hs_share,
           degrees / nullif(population, 0) AS degree_share,
           poor / nullif(population, 0) AS poverty_share
    FROM (
        SELECT * FROM areas
        UNION ALL
        SELECT dataset_id, year_id, 'state', state_fips, state_fips,
               sum(population), sum(graduates), sum(degrees), sum(poor)
        FROM areas WHERE level = 'place' GROUP BY dataset_id, year_id, state_fips
    )
"""

_PLACE_ESTIMATES_CTE = """
    figures AS (
        SELECT dataset_id, year_id, variable_id, state_fips, place_fips, max(estimate) AS estimate
        FROM estimates WHERE place_fips IS NOT NULL AND estimate >= 0 GROUP BY ALL
    )
"""

PLACE_RANKINGS = f"""
    WITH {_PLACE_ESTIMATES_CTE}
    SELECT *, rank() OVER (in_state ORDER BY estimate DESC) AS state_rank,
           count(*) OVER in_state AS state_places,
           rank() OVER (in_nation ORDER BY estimate DESC) AS national_rank,
           count(*) OVER in_nation AS national_places
    FROM figures WHERE variable_id IN ('B19013_001E', 'B25064_001E', 'B25077_001E')
    WINDOW in_state AS (PARTITION BY dataset_id, year_id, variable_id, state_fips),
           in_nation AS (PARTITION BY dataset_id, year_id, variable_id)
"""

SIZE_SAMPLE = f"""
    WITH {_PLACE_ESTIMATES_CTE},
    ranked AS (
        SELECT *, count(*) OVER in_scope AS n,
               row_number() OVER (
                   in_scope ORDER BY estimate DESC, state_fips, place_fips) AS size_rank
        FROM figures WHERE variable_id = 'B01003_001E'
        WINDOW in_scope AS (PARTITION BY dataset_id, year_id)
    )
    SELECT dataset_id, year_id, size_class, size_rank, state_fips, place_fips,
           estimate AS population
    FROM (
        SELECT *, 'largest' AS size_class FROM ranked WHERE size_rank <= 35
        UNION ALL SELECT *, 'middle' FROM ranked WHERE abs(size_rank - ceil(n / 2)) <= 17
        UNION ALL SELECT *, 'smallest' FROM ranked WHERE size_rank > n - 35
    )
"""

YEAR_OVER_YEAR_CHANGES = """
    SELECT e.dataset_id, state_fips, county_fips, place_fips, variable_id, year,
           lag(year) OVER series AS previous_year,
           estimate, lag(estimate) OVER series AS previous_estimate,
           estimate - previous_estimate AS change,
           change / nullif(previous_estimate, 0) AS relative_change
    FROM (SELECT DISTINCT * FROM estimates WHERE estimate >= 0) e
    JOIN survey_years y ON y.id = e.year_id AND y.dataset_id = e.dataset_id
    WINDOW series AS (
        PARTITION BY e.dataset_id, state_fips, county_fips, place_fips, variable_id ORDER BY year)
    QUALIFY previous_year IS NOT NULL
"""

DIMENSION_CHANGES = """
    WITH stored(dimension, dataset_id, year_id, state_fips, member, text) AS (
        SELECT 'variable', dataset_id, year_id, NULL, id, description FROM survey_variables
        UNION ALL SELECT 'state', dataset_id, year_id, state_fips, state_fips::VARCHAR, state_name
        FROM geo_states
        UNION ALL
        SELECT 'county', dataset_id, year_id, state_fips, county_fips::VARCHAR, county_name
        FROM geo_counties
        UNION ALL SELECT 'place', dataset_id, year_id, state_fips, place_fips::VARCHAR, place_name
        FROM geo_places
    ),
    members AS (
        SELECT dimension, dataset_id, year, concat(state_fips) AS state, member, text
        FROM stored NATURAL JOIN (SELECT id AS year_id, dataset_id, year FROM survey_years)
    ),
    steps AS (
        SELECT *, lag(year) OVER (PARTITION BY dimension, dataset_id ORDER BY year) AS previous_year
        FROM (SELECT DISTINCT dimension, dataset_id, year FROM members)
        QUALIFY previous_year IS NOT NULL
    ),
    older AS (
        FROM steps
        NATURAL JOIN (SELECT * RENAME (year AS previous_year, text AS old_text) FROM members)
    ),
    newer AS (FROM steps NATURAL JOIN (SELECT * RENAME (text AS new_text) FROM members))
    SELECT dimension, dataset_id, year, previous_year,
           try_cast(state AS BIGINT) AS state_fips, member,
           CASE WHEN old_text IS NULL THEN 'added' WHEN new_text IS NULL THEN 'removed'
                ELSE 'renamed' END AS change,
           old_text, new_text
    FROM older NATURAL FULL JOIN newer
    WHERE old_text IS DISTINCT FROM new_text
"""

EXACT_VARIABLE_COVERAGE = """
    SELECT dataset_id, year_id, variable_id, count(*) AS n_rows,
           count(*) FILTER (estimate = -666666666) AS n_sentinel_rows,
           count(DISTINCT (state_fips, place_fips)) FILTER (estimate >= 0) AS usable_places
    FROM estimates WHERE place_fips IS NOT NULL GROUP BY ALL
"""

HIGH_SCHOOL_SHARES_BY_NORMALIZED_NAME = f"""
    WITH {NAMED_FACTS_CTE},
    folded AS (
        SELECT *, lower(rtrim(place_name, ' ')) AS place,
               min(state_name) OVER (PARTITION BY lower(rtrim(state_name, ' '))) AS state
        FROM facts WHERE variable_id IN ('B01003_001E', 'B15003_017E')
    )
    SELECT state AS state_name, sum(hs.estimate) AS hs_attainment_total,
           sum(people.estimate) AS population_total,
           hs_attainment_total / nullif(population_total, 0) AS hs_attainment_proportion
    FROM folded people JOIN folded hs USING (state, place)
    WHERE people.variable_id = 'B01003_001E' AND hs.variable_id = 'B15003_017E' GROUP BY state
"""

CURRENT_ESTIMATES = """
    SELECT state_fips, county_fips, place_fips, variable_id, dataset_id, year, estimate,
           margin_of_error
    FROM estimates NATURAL JOIN (SELECT id AS year_id, dataset_id, year FROM survey_years)
    WHERE dataset_id IN ('acs1', 'acs5') AND estimate >= 0
    QUALIFY row_number() OVER (
        PARTITION BY state_fips, county_fips, place_fips, variable_id
        ORDER BY year DESC, dataset_id DESC) = 1
"""
