"""Expressions that validate and parse survey service response bodies.

A response is *valid* if its status is 200, its required request parameters are set and its entire
body matches the schema for its kind. `from_json` alone is too permissive: it ignores trailing text,
coerces any value to a string and reformats numbers. These parsers return null for malformed bodies.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from townscope.functions.text import first_non_empty

# Request columns that must be non-null to parse each kind of response.
REQUIRED_PARAMS = {
    "years": (),
    "groups": ("year",),
    "variables": ("year", "group_id"),
    "states": ("year",),
    "counties": ("year", "state_fips"),
    "places": ("year", "state_fips"),
    "estimates": ("year", "state_fips", "variable_ids"),
    "margins": ("year", "state_fips", "variable_ids"),
    "statewide": ("year", "state_fips", "variable_ids"),
}

# JSON tokens. Possessive quantifiers keep matching linear and avoid stack overflows on long bodies.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_NEXT_NUMBER = rf'\G((?:{_STRING}|[^"0-9-]++)*+)({_NUMBER})'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_GROUP_TEXT_FIELDS = ("id", "name", "purpose", "description")


def _grid_pattern(cell_pattern: str) -> str:
    def array_pattern(element: str) -> str:
        return rf"\[{_SPACE}(?:(?:{element}){_SPACE}(?:,{_SPACE}(?!\])|(?=\])))*+\]"

    return rf"\A{_SPACE}{array_pattern(array_pattern(cell_pattern))}{_SPACE}\z"


def is_grid(body: Column) -> Column:
    """Check whether the body is a JSON array of arrays of strings, numbers and nulls."""
    return body.rlike(_grid_pattern(f"{_STRING}|null|{_NUMBER}"))


def parse_grid(body: Column) -> Column:
    """Parse a grid into rows, including the header, preserving each number's original text."""
    quoted_body = F.when(body.rlike(_grid_pattern(f"{_STRING}|null")), body).when(
        is_grid(body), F.regexp_replace(body, _NEXT_NUMBER, '$1"$2"')
    )
    return F.from_json(quoted_body, "array<array<string>>")


def _null_unless(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return `value` if `predicate` holds, else null. The array makes Spark evaluate it once."""
    return F.get(F.filter(F.array(value), predicate), 0)


def _parse_object_field(body: Column, field_name: str, field_type: str) -> Column:
    """Parse one field of a JSON object, wrapping it in an envelope to detect trailing text."""
    envelope = F.from_json(
        F.concat(F.lit('{"bodies":['), body, F.lit('],"closed":true}')),
        f"bodies array<struct<{field_name}: {field_type}>>, closed boolean, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    validated = _null_unless(
        envelope, lambda e: e.corrupt.isNull() & e.closed & (F.size(e.bodies) == 1)
    )
    return F.get(validated.bodies, 0)[field_name]


def _is_string_or_null(value: Column) -> Column:
    return value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")


def parse_groups(body: Column) -> Column:
    """Parse a group list into an array of `(id, text, variables_count)` structs."""

    def is_well_formed(group: Column) -> Column:
        text_values = F.array(*(group[name] for name in _GROUP_TEXT_FIELDS))
        return group.isNotNull() & F.forall(text_values, _is_string_or_null)

    def to_struct(group: Column) -> Column:
        text_fields = {name: group[name].cast("string") for name in _GROUP_TEXT_FIELDS}
        return F.struct(
            first_non_empty(text_fields["id"], text_fields["name"]).alias("id"),
            first_non_empty(text_fields["purpose"], text_fields["description"]).alias(
                "text"
            ),
            F.coalesce(group["variables_count"].try_cast("int"), F.lit(0)).alias(
                "variables_count"
            ),
        )

    fields_ddl = ", ".join(f"{name}: variant" for name in _GROUP_TEXT_FIELDS)
    groups = _parse_object_field(
        body, "groups", f"array<struct<{fields_ddl}, variables_count: bigint>>"
    )
    return F.transform(
        _null_unless(groups, lambda arr: F.forall(arr, is_well_formed)), to_struct
    )


def parse_variables(body: Column) -> Column:
    """Parse a variable list into an array of `(id, text)` structs, preserving their order."""

    def is_well_formed(entry: Column) -> Column:
        return entry["value"].isNotNull() & _is_string_or_null(entry["value"]["label"])

    def to_struct(entry: Column) -> Column:
        label = entry["value"]["label"].cast("string")
        return F.struct(entry["key"].alias("id"), label.alias("text"))

    entries = F.map_entries(
        _parse_object_field(body, "variables", "map<string, struct<label: variant>>")
    )
    return F.transform(
        _null_unless(entries, lambda arr: F.forall(arr, is_well_formed)), to_struct
    )


def _success_predicate(kind: str) -> str:
    return " AND ".join(
        ["status = 200", *(f"{name} IS NOT NULL" for name in REQUIRED_PARAMS[kind])]
    )


def content(kind: str) -> Column:
    """Parse the body of a response of the given kind, returning null for invalid responses."""
    parsers = {
        "years": lambda page: page,
        "groups": parse_groups,
        "variables": parse_variables,
    }
    return F.when(
        F.expr(_success_predicate(kind)), parsers.get(kind, parse_grid)(F.col("body"))
    )


def is_valid_response() -> Column:
    """Check whether a response of any kind is valid. Never returns null."""
    kind, body = F.col("kind"), F.col("body")
    is_success = F.expr(
        " OR ".join(
            f"(kind = '{k}' AND {_success_predicate(k)})" for k in REQUIRED_PARAMS
        )
    )
    is_well_formed = (
        F.when(kind == "years", body.isNotNull())
        .when(kind == "groups", parse_groups(body).isNotNull())
        .when(kind == "variables", parse_variables(body).isNotNull())
        .otherwise(is_grid(body))
    )
    return F.coalesce(is_success & is_well_formed, F.lit(False))
