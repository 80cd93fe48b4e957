"""DuckDB reference SQL for the streaming queries' results once all input is processed."""

from townscope.queries.inputs_sql import DECODED_LOG_CTE, NAMED_FACTS_CTE

LATEST_FETCHED_ESTIMATES = f"""
    WITH {DECODED_LOG_CTE}
    SELECT dataset_id, year, state_fips, county_fips, place_fips, variable_id, estimate,
           response_id, fetched_at
    FROM first_figures
"""

HOURLY_FETCH_HEALTH = """
    SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, kind,
           count(*) AS n_attempts,
           count(*) FILTER (attempt > 1) AS n_retries,
           count(*) FILTER (status IS DISTINCT FROM 200) AS n_failed,
           count(*) FILTER (status = 429) AS n_throttled,
           count(*) FILTER (status IS NULL) AS n_timeouts,
           count(*) FILTER (status IS DISTINCT FROM 200 AND attempt >= 5) AS n_exhausted
    FROM (SELECT DISTINCT * FROM api_responses) GROUP BY ALL
"""

STATE_TOTALS = """
    SELECT dataset_id, year_id, state_fips, state_name, count(DISTINCT place_fips) AS n_places,
           sum(if(variable_id = 'B01003_001E', estimate, 0)) AS population,
           sum(if(variable_id != 'B01003_001E', estimate, 0)) AS degrees,
           degrees / nullif(population, 0) AS degree_share
    FROM (SELECT DISTINCT * FROM estimates) NATURAL JOIN geo_states
    WHERE place_fips IS NOT NULL AND estimate >= 0
      AND variable_id SIMILAR TO 'B01003_001E|B15003_02[2-5]E'
    GROUP BY dataset_id, year_id, state_fips, state_name
"""

LARGEST_ESTIMATES = f"""
    WITH {NAMED_FACTS_CTE}
    SELECT state_fips, place_fips, variable_id, max(estimate) AS estimate FROM facts GROUP BY ALL
"""

DAILY_LOOKUP_HITS = """
    WITH held AS (
        SELECT dataset_id, year_id, state_fips, place_fips, list(DISTINCT variable_id) AS held_ids
        FROM estimates WHERE county_fips IS NULL GROUP BY ALL
    ),
    requests AS (
        SELECT requested_at, list_unique(variable_ids) AS asked,
               len(list_intersect(variable_ids, coalesce(held_ids, []))) AS found
        FROM (SELECT DISTINCT * FROM lookup_requests)
        NATURAL JOIN (SELECT id AS year_id, dataset_id, year FROM survey_years)
        NATURAL LEFT JOIN held
        WHERE route = 'estimates' AND asked > 0 AND state_fips IS NOT NULL
          AND place_fips IS NOT NULL AND county_fips IS NULL
    )
    SELECT make_timestamp(epoch_us(requested_at))::DATE AS day,
           count(*) FILTER (found = asked) AS n_full,
           count(*) FILTER (found BETWEEN 1 AND asked - 1) AS n_partial,
           count(*) FILTER (found = 0) AS n_missed,
           n_missed > 500 AS over_quota
    FROM requests GROUP BY day
"""
