"""DuckDB reference SQL for the warehouse queries. Fact ids are assigned in no fixed order."""

from townscope.queries.ingest_sql import AVAILABLE_RELEASE_ESTIMATES_WITH_LINEAGE
from townscope.queries.inputs_sql import NAMED_FACTS_CTE
from townscope.queries.maintenance_sql import REVISED_ESTIMATES

_INGESTED_YEAR_IDS = """
    (SELECT id FROM survey_years NATURAL JOIN ingest_checkpoints WHERE estimates_ingested)
"""

DENORMALIZED_WITHOUT_IDS = f"WITH {NAMED_FACTS_CTE} SELECT * FROM full_estimates"

FACTS_WITHOUT_IDS = f"""
    SELECT DISTINCT place_fips, county_fips, state_fips, dataset_id, year_id, group_id, variable_id,
           estimate, margin_of_error, if(year_id IN {_INGESTED_YEAR_IDS}, 1, 2) AS load_no
    FROM estimates
"""

OUTDATED_FACTS = f"""
    SELECT place_fips, state_fips, county_fips, variable_id, dataset_id, year_id,
           old_estimate, new_estimate
    FROM ({REVISED_ESTIMATES}) WHERE action = 'updated'
"""

DIMENSION_MEMBERS = f"""
    WITH members(dimension, dataset_id, year_id, state_fips, member, label) AS (
        SELECT 'dataset', id, NULL, NULL, id, code FROM survey_datasets
        UNION ALL SELECT 'year', dataset_id, id, NULL, id::VARCHAR, year::VARCHAR FROM survey_years
        UNION ALL SELECT 'group', dataset_id, year_id, NULL, id, description FROM survey_groups
        UNION ALL SELECT 'variable', dataset_id, year_id, NULL, id, description
        FROM survey_variables
        UNION ALL SELECT 'state', dataset_id, year_id, state_fips, state_fips::VARCHAR, state_name
        FROM geo_states
        UNION ALL
        SELECT 'county', dataset_id, year_id, state_fips, county_fips::VARCHAR, county_name
        FROM geo_counties
        UNION ALL SELECT 'place', dataset_id, year_id, state_fips, place_fips::VARCHAR, place_name
        FROM geo_places
    )
    SELECT *, if(dimension = 'dataset' OR year_id IN {_INGESTED_YEAR_IDS}, 1, 2) AS load_no FROM members
"""

PIVOTED_CELLS = f"""
    WITH {NAMED_FACTS_CTE},
    matrix_columns AS (SELECT list(DISTINCT variable_id ORDER BY variable_id) AS ids FROM facts),
    grid AS (
        SELECT place_fips, state_fips, unnest(ids) AS variable_id,
               generate_subscripts(ids, 1)::INT AS column_no
        FROM (SELECT DISTINCT place_fips, state_fips FROM facts), matrix_columns
    )
    SELECT place_fips, state_fips, variable_id, column_no, max(estimate) AS estimate
    FROM grid NATURAL LEFT JOIN facts GROUP BY ALL
"""

FULL_LOAD_POPULATED_CELLS = f"""
    SELECT state_fips, place_fips, variable_id,
           dense_rank() OVER (ORDER BY variable_id)::INT AS column_no,
           max(estimate) AS estimate, count(*) AS n_facts, count(margin_of_error) AS n_margins
    FROM ({AVAILABLE_RELEASE_ESTIMATES_WITH_LINEAGE})
    WHERE estimate IS NOT NULL GROUP BY state_fips, place_fips, variable_id
"""
