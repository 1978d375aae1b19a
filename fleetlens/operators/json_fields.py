"""Count fields in arbitrarily nested JSON documents, one nesting level per iteration."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from fleetlens.sources.scratch import materialize

# Explode object members and array elements into (path, value) rows. The root path is null.
_EXPLODE_CHILDREN_EXPR = """
    inline(coalesce(
        transform(
            map_entries(members), m -> struct(concat_ws('.', path, m.key) AS path, m.value AS value)
        ),
        transform(elements, value -> struct(path || '[]' AS path, value AS value))
    ))
"""
_CONTAINER_CAST_EXPRS = [
    "try_cast(value AS map<string, variant>) AS members",
    "try_cast(value AS array<variant>) AS elements",
]
_JSON_TYPE_EXPR = """
    CASE WHEN members IS NOT NULL THEN 'object'
         WHEN elements IS NOT NULL THEN 'array'
         WHEN value IS NULL OR is_variant_null(value) THEN 'null'
         ELSE decode(schema_of_variant(value), 'STRING', 'string', 'BOOLEAN', 'boolean', 'number')
    END AS json_type
"""


def count_fields(df: DataFrame, id_col: str, variant_col: str) -> DataFrame:
    """Count values (`n_values`) and documents (`n_documents`) per `field_path` and `json_type`.

    `variant_col` holds the documents and `id_col` must be unique. Paths join member names with '.'
    and append '[]' for array elements. Only objects and arrays carry over to the next iteration.
    """
    containers = df.selectExpr(id_col, "string(NULL)", variant_col).toDF(
        "key", "path", "value"
    )
    level_dfs = []
    while not level_dfs or not containers.isEmpty():
        children = containers.selectExpr("*", *_CONTAINER_CAST_EXPRS).selectExpr(
            "key", _EXPLODE_CHILDREN_EXPR
        )
        typed = children.selectExpr("*", *_CONTAINER_CAST_EXPRS).selectExpr(
            "key", "path", "value", _JSON_TYPE_EXPR
        )
        level_dfs.append(typed.drop("value"))
        containers = materialize(
            typed.filter("json_type IN ('object', 'array')").drop("json_type")
        )
    return (
        reduce(lambda acc, level_df: acc.union(level_df), level_dfs)
        .groupBy(col("path").alias("field_path"), "json_type")
        .agg(count("*").alias("n_values"), count_distinct("key").alias("n_documents"))
    )
