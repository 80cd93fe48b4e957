"""Create DataFrames from small driver-side data, such as settings and fitted models."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Return rows as a local relation, which has a known size and needs no Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows)) or [()] * len(spark_schema)
    arrow_schema = to_arrow_schema(spark_schema)
    arrays = [
        pa.array(values, field.type) for values, field in zip(columns, arrow_schema)
    ]
    return spark.createDataFrame(pa.table(arrays, schema=arrow_schema), spark_schema)
