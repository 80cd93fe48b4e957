"""Read and write the place-by-variable matrix as CSV with a header, for use in other tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from townscope.sources import folders
from townscope.tables import DOUBLE, LONG, PLACE_MATRIX

# The parser preallocates `maxColumns` fields. The default is too low for a full load's variables.
_CSV_OPTIONS = {"header": True, "maxColumns": 1 << 20}


def write_matrix_csv(matrix: DataFrame, path: str) -> None:
    """Write a wide matrix to a new directory.

    Nulls are written as empty fields, and NaN and infinities as `NaN`, `Infinity` and `-Infinity`.
    """
    matrix.write.csv(path, header=True)


def export_matrix_csv(matrix: DataFrame, export_dir: str) -> str:
    """Write the next numbered export under `export_dir` and return its path.

    Earlier exports stay readable, and `get_latest_export` returns the last completed one until
    this write finishes.
    """
    existing_exports = folders.glob_paths(matrix.sparkSession, f"{export_dir}/export-*")
    next_number = (
        int(existing_exports[-1].rpartition("-")[2]) + 1 if existing_exports else 1
    )
    path = f"{export_dir}/export-{next_number:06d}"
    write_matrix_csv(matrix, path)
    return path


def get_latest_export(spark: SparkSession, export_dir: str) -> str | None:
    """Return the path of the latest completed export under `export_dir`, or None."""
    markers = folders.glob_paths(spark, f"{export_dir}/export-*/_SUCCESS")
    return markers[-1].removesuffix("/_SUCCESS") if markers else None


def read_matrix_csv(
    spark: SparkSession, path: str, features: Sequence[str] | None = None
) -> DataFrame:
    """Read a wide matrix: two integer FIPS key columns, then one double column per feature.

    If `path` is a directory of exports, the latest completed one is read. If `features` is omitted,
    the names come from the first file's header. Column types are never inferred.
    The read fails on any mismatched header or non-numeric field.
    """
    path = get_latest_export(spark, path) or path
    key_columns = PLACE_MATRIX.key
    if features is None:
        features = spark.read.csv(path, **_CSV_OPTIONS).columns[len(key_columns) :]
    schema = StructType([StructField(name, LONG) for name in key_columns])
    for name in features:
        schema.add(name, DOUBLE)
    return spark.read.csv(
        path, schema, enforceSchema=False, mode="FAILFAST", **_CSV_OPTIONS
    )
