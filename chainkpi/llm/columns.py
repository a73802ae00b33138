"""Column helpers that work regardless of a DataFrame's other columns."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as top-level columns, replacing existing columns of the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inside a lambda, Spark would re-evaluate it for every element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def nested_literal(value: object, spark_type: str) -> Column:
    """Build a single literal from nested lists and dicts, avoiding a separate expression per element."""
    return F.from_json(F.lit(json.dumps(value)), spark_type)


def null_to_max_long(ids: Column) -> Column:
    """Cast `ids` to bigint, replacing nulls with the maximum bigint value."""
    return F.coalesce(ids.cast("bigint"), F.lit((1 << 63) - 1))


def bucketize(value: Column, bounds: Sequence, spark_type: str = "bigint") -> Column:
    """Return the number of ascending `bounds` that are at most `value`, using binary search. Nulls sort last."""
    bounds_array = nested_literal(list(bounds), f"array<{spark_type}>")
    strides = F.lit([1 << power for power in range(len(bounds).bit_length(), -1, -1)])

    def search_step(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + stride - 1) <= value, index + stride
        ).otherwise(index)

    return F.when(value.isNull(), len(bounds)).otherwise(
        F.aggregate(strides, F.lit(0), search_step)
    )
