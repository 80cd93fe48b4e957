"""Survey variables used by the reports and the tier study.

A variable id consists of a group id, an underscore, a three-digit line number, and `E` for an
estimate or `M` for its margin of error.
"""

from collections.abc import Iterable

# The value the survey API returns for a missing estimate.
MISSING_VALUE_SENTINEL = -666666666.0

POPULATION = "B01003_001E"
BELOW_POVERTY_LEVEL = "B14006_002E"
HIGH_SCHOOL_GRADUATES = "B15003_017E"
MEDIAN_INCOME = "B19013_001E"
MEDIAN_RENT = "B25064_001E"
MEDIAN_HOME_VALUE = "B25077_001E"


def build_variable_ids(group_id: str, line_numbers: Iterable[int]) -> tuple[str, ...]:
    """Return the estimate variable ids for the given line numbers of a group."""
    return tuple(f"{group_id}_{line_number:03d}E" for line_number in line_numbers)


def get_group_ids(variable_ids: Iterable[str]) -> tuple[str, ...]:
    """Return the sorted, distinct group ids of the given variables."""
    return tuple(
        sorted({variable_id.partition("_")[0] for variable_id in variable_ids})
    )


# Bachelor's, master's, professional and doctoral degrees.
DEGREE_VARIABLES = build_variable_ids("B15003", range(22, 26))

# The variable ids in each feature set of the tier study.
FEATURE_SETS = {
    "housing": (
        "B25001_001E",
        "B25002_001E",
        "B25010_001E",
        MEDIAN_RENT,
        "B25070_001E",
        MEDIAN_HOME_VALUE,
    ),
    "income": (
        MEDIAN_INCOME,
        "B19301_001E",
        *build_variable_ids("B19001", range(1, 18)),
    ),
    "education": build_variable_ids("B15003", (17, 22, 23, 25)),
    "enrollment": build_variable_ids("B14007", range(1, 20)),
    "poverty_school": build_variable_ids("B14006", range(1, 22)),
    "child_assistance": build_variable_ids("B09010", range(1, 14)),
    "poverty_sex_age": build_variable_ids("B17001", range(1, 29)),
}

# Counts of people, which the study normalizes to per-capita rates.
COUNT_FEATURES = (
    *FEATURE_SETS["enrollment"],
    *FEATURE_SETS["poverty_school"],
    *FEATURE_SETS["child_assistance"],
    *FEATURE_SETS["poverty_sex_age"],
)

# Ingestion loads the entire group that each of these variables belongs to.
WANTED_VARIABLES = (
    POPULATION,
    *(name for names in FEATURE_SETS.values() for name in names),
)
