"""Explicit schemas of the raw tables and readers that bind columns by name.

Reading with a fixed schema keeps types stable across files, lets Parquet prune
columns, and fails loudly when a file carries an incompatible type.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "ad_impressions": _schema(
        ("impression_id", L), ("user", L), ("time_stamp", L), ("adgroup_id", L),
        ("pid", S), ("noclk", I), ("clk", I),
    ),
    "user_profile": _schema(
        ("userid", L), ("cms_segid", L), ("cms_group_id", L), ("final_gender_code", L),
        ("age_level", L), ("pvalue_level", L), ("shopping_level", L), ("occupation", L),
        ("new_user_class_level", L),
    ),
    "ad_feature": _schema(
        ("adgroup_id", L), ("cate_id", L), ("campaign_id", L), ("customer", L),
        ("brand", L), ("price", D),
    ),
    "behavior_log": _schema(
        ("user", L), ("time_stamp", L), ("btag", S), ("cate", L), ("brand", L),
    ),
    "item_vectors": _schema(("item_id", L), ("embedding", T.ArrayType(D))),
    "item_popularity": _schema(("item_id", L), ("popularity", L)),
    "item_exclusions": _schema(("item_id", L), ("excluded_item_id", L)),
    "auc_history": _schema(("run_id", L), ("epoch", I), ("train_auc", D), ("val_auc", D)),
    "encoder_weights": _schema(("layer", L), ("name", S), ("position", L), ("values", T.ArrayType(D))),
    "ctr_predictions": _schema(
        ("impression_id", L), ("model_id", S), ("split", S), ("score", D), ("label", I),
    ),
}

# Raw column names mapped to the canonical names used throughout the pipeline.
CANONICAL_NAMES: dict[str, dict[str, str]] = {
    "ad_impressions": {"user": "user_id", "clk": "label"},
    "user_profile": {"userid": "user_id"},
    "ad_feature": {"customer": "customer_id"},
    "behavior_log": {"user": "user_id"},
}

# Text values read as missing from delimited files.
NULL_TOKENS = ("", "NULL", "null", "NaN", "nan", "None", "\\N")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw Parquet table with its explicit schema (columns bound by name)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def canonical(df: DataFrame, name: str) -> DataFrame:
    """Rename the raw columns of table ``name`` that are present to canonical names."""
    mapping = {k: v for k, v in CANONICAL_NAMES.get(name, {}).items() if k in df.columns}
    return df.withColumnsRenamed(mapping) if mapping else df


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip surrounding white space from column names."""
    return df.toDF(*[c.strip() for c in df.columns])


def impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical impressions: user -> user_id, clk -> label, noclk dropped."""
    return canonical(read_table(spark, data_dir, "ad_impressions"), "ad_impressions").drop("noclk")


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical(read_table(spark, data_dir, "user_profile"), "user_profile")


def ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical(read_table(spark, data_dir, "ad_feature"), "ad_feature")


def behaviors(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Canonical behaviour log, or None when the log is absent (later jobs go on without it)."""
    path = table_path(data_dir, "behavior_log")
    try:
        return canonical(spark.read.schema(RAW_SCHEMAS["behavior_log"]).parquet(path), "behavior_log")
    except Exception as exc:  # the reader raises AnalysisException for a missing path
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def behaviors_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical behaviour log; without one, no rows."""
    found = behaviors(spark, data_dir)
    return canonical(spark.createDataFrame([], RAW_SCHEMAS["behavior_log"]), "behavior_log") if found is None else found


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a delimited file with a header, binding columns by their trimmed names.

    Every column is read as text, null tokens become NULL, and values are cast to the
    schema's types through decimal so that ``3.0`` in an integer column reads as 3.
    Columns of the schema missing from the file come back as NULL.
    """
    raw = trim_headers(spark.read.option("header", True).option("inferSchema", False).csv(path))
    out = []
    for field in schema.fields:
        if field.name not in raw.columns:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        txt = F.trim(F.col(f"`{field.name}`"))
        txt = F.when(txt.isin(*NULL_TOKENS), None).otherwise(txt)
        if isinstance(field.dataType, (T.LongType, T.IntegerType)):
            val = F.floor(txt.try_cast(T.DecimalType(38, 10))).try_cast(field.dataType)
        elif isinstance(field.dataType, T.DoubleType):
            val = txt.try_cast(T.DoubleType())
        else:
            val = F.col(f"`{field.name}`")
            val = F.when(F.trim(val).isin(*NULL_TOKENS), None).otherwise(val)
        out.append(val.alias(field.name))
    return raw.select(*out)
