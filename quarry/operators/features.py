"""Feature construction in long ``(entity, feature, value)`` form.

Long form keeps every feature sparse and lets Spark group, join and pivot
features without knowing the vocabulary in advance; ``to_sparse_vectors``
turns it into MLlib vectors once the vocabulary is fixed.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import nesting_depth

NUMERIC_VARIANTS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def list_indicators(df: DataFrame, key: str, array_col: str, feature_col: str = "feature",
                    value_col: str = "value") -> DataFrame:
    """One row with value 1 per entity and distinct list element; empty lists give no rows."""
    return (df.select(key, F.explode(F.array_distinct(array_col)).alias(feature_col))
              .select(key, feature_col, F.lit(1).alias(value_col)))


def flatten_json_features(df: DataFrame, key: str, json_col: str, sep: str = "_",
                          feature_col: str = "feature", value_col: str = "value") -> DataFrame:
    """Flatten a JSON object column into numeric features.

    Nested object keys join with ``sep``; booleans become 0 or 1; numbers stay;
    a string ``s`` under path ``k`` becomes feature ``k{sep}s`` with value 1;
    JSON null (and arrays) give no row; null or unparsable text gives no rows.
    Where two paths join to one name, the larger value counts.
    Parsing uses Spark's variant type, so it stays in the JVM.
    """
    bare = F.regexp_replace(json_col, r'"(?:[^"\\]++|\\.)*+"', "")
    levels = df.agg(F.max(nesting_depth(bare, "{", "}"))).first()[0] or 1
    root = df.select(key, F.try_parse_json(F.col(json_col)).alias("__v")).filter(F.col("__v").isNotNull())

    def entries(col):
        return F.explode(F.try_variant_get(col, "$", "map<string,variant>")).alias("__k", "__val")

    level = root.select(key, entries("__v")).select(key, F.col("__k").alias("__path"), "__val")
    leaves = []
    for _ in range(levels):
        kind = F.schema_of_variant("__val")
        is_obj = kind.startswith("OBJECT")
        leaves.append(level.filter(~is_obj))
        level = (level.filter(is_obj)
                 .select(key, "__path", entries("__val"))
                 .select(key, F.concat_ws(sep, "__path", "__k").alias("__path"), "__val"))
    flat = leaves[0]
    for extra in leaves[1:]:
        flat = flat.unionByName(extra)
    kind = F.schema_of_variant("__val")
    is_num = kind.isin(*NUMERIC_VARIANTS) | kind.startswith("DECIMAL")
    feature = (F.when(kind == "STRING", F.concat_ws(sep, "__path", F.col("__val").cast("string")))
               .otherwise(F.col("__path")))
    value = (F.when(kind == "BOOLEAN", F.col("__val").cast("boolean").cast("double"))
             .when(is_num, F.col("__val").cast("double"))
             .when(kind == "STRING", F.lit(1.0)))
    named = flat.select(key, feature.alias(feature_col), value.alias(value_col)).filter(F.col(value_col).isNotNull())
    return named.groupBy(key, feature_col).agg(F.max(value_col).alias(value_col))


def to_sparse_vectors(long: DataFrame, key: str, feature_col: str = "feature", value_col: str = "value",
                      out_col: str = "features", indexer_model=None):
    """Assemble long features into one sparse vector per entity.

    The feature vocabulary is indexed once (``StringIndexer``); entities with no
    features get no row, so callers left-join and fill an empty vector.
    Returns ``(vectors, size, fitted_indexer)``.
    """
    if indexer_model is None:
        indexer_model = StringIndexer(inputCol=feature_col, outputCol="__idx", handleInvalid="skip").fit(long)
    size = len(indexer_model.labels)
    indexed = indexer_model.transform(long)
    grouped = indexed.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(
        F.col("__idx").cast("int").alias("i"), F.col(value_col).cast("double").alias("v")))).alias("__e"))
    to_vec = F.udf(lambda e: SparseVector(size, [x.i for x in e], [x.v for x in e]), VectorUDT())
    return grouped.select(key, to_vec("__e").alias(out_col)), size, indexer_model
