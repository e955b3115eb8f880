"""Wide-frame helpers: flatten nested records, align to a trained schema, coerce
time columns by name, and sanitize feature names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flatten_records(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested struct fields become dotted columns; arrays and maps stay whole."""

    def walk(dtype: T.DataType, path: list[str]):
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                yield from walk(f.dataType, path + [f.name])
        else:
            yield path

    cols = []
    for f in df.schema.fields:
        for path in walk(f.dataType, [f.name]):
            ref = F.col(path[0])
            for p in path[1:]:
                ref = ref.getField(p)
            cols.append(ref.alias(sep.join(path)))
    return df.select(*cols)


def align_to_training_schema(df: DataFrame, schema: T.StructType, fill_numbers: bool = False) -> DataFrame:
    """Keep the trained columns in the trained order: drop new ones, add missing ones.

    Missing timestamps are NULL, missing text is '', missing numbers NULL (or 0
    with ``fill_numbers``); any other missing type is an error.
    """
    have = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in have:
            cols.append(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, (T.TimestampType, T.DateType)):
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.lit("").alias(f.name))
        elif isinstance(f.dataType, T.NumericType):
            cols.append((F.lit(0) if fill_numbers else F.lit(None)).cast(f.dataType).alias(f.name))
        else:
            raise TypeError(f"cannot add missing column {f.name} of type {f.dataType.simpleString()}")
    return df.select(*cols)


def coerce_time_columns(df: DataFrame) -> DataFrame:
    """Turn columns into timestamps by their (case-sensitive) names.

    A column named ``timestamp`` holds epoch seconds; a text column whose name
    contains ``Date`` is parsed as a date text; a numeric column whose name
    contains ``date`` (``last_updated`` too) is epoch seconds. A value that
    does not convert becomes NULL; the column stays.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        leaf = f.name.split(".")[-1]
        numeric = isinstance(f.dataType, T.NumericType)
        if leaf == "timestamp" and numeric:
            cols.append(F.timestamp_micros((c.cast("double") * 1e6).cast("bigint")).alias(f.name))
        elif "Date" in leaf and isinstance(f.dataType, T.StringType):
            cols.append(F.coalesce(F.try_to_timestamp(c), F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))).alias(f.name))
        elif ("date" in leaf or leaf == "last_updated") and numeric:
            cols.append(F.timestamp_micros((c.cast("double") * 1e6).cast("bigint")).alias(f.name))
        else:
            cols.append(c.alias(f.name))
    return df.select(*cols)


def sanitize_column_names(features: DataFrame, name_col: str) -> DataFrame:
    """Replace '[', ']', '<' and ',' in the feature names that ``name_col`` holds by '_'.

    ``features`` is in long form, one row per feature that a domain has, so the number
    of names isn't limited. The job fails when two names become equal.
    """
    names = features.select(F.col(name_col).alias("_old")).distinct().groupBy(F.regexp_replace("_old", r"[\[\]<,]", "_").alias("_new"))
    names = names.agg(F.min("_old").alias("_old"), F.max("_old").alias("_last"))
    collision = F.concat(F.lit("feature names collide once sanitized: "), "_old", F.lit(" and "), "_last")
    sound = names.where(F.when(F.col("_old") == F.col("_last"), True).otherwise(F.raise_error(collision).cast("boolean")))
    return features.join(sound, features[name_col] == sound["_old"]).withColumn(name_col, F.col("_new")).select(features.columns)
