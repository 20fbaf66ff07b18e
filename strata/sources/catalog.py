"""Declared column types in the session catalog, and the text widths that go with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import MAX_TEXT


def declared_type(field: T.StructField) -> str:
    """SQL type of a stored column."""
    return f"varchar({MAX_TEXT})" if isinstance(field.dataType, T.StringType) else field.dataType.simpleString()


def column_list(schema: T.StructType) -> str:
    """The columns of a table declaration."""
    return ", ".join(f"{f.name} {declared_type(f)}" for f in schema.fields)


def fitting(df: DataFrame, schema: T.StructType, any_width: bool = False) -> DataFrame:
    """``df``, failing when run if a text is wider than declared.  As in an insert, trailing spaces beyond the width are
    cut.  With ``any_width``, texts stay whole whatever their width.  A declared column of another type is refused at once; columns
    that are not declared pass."""
    declared = {f.name: f.dataType for f in schema.fields}
    for field in df.schema.fields:
        if field.name in declared and field.dataType != declared[field.name]:
            raise TypeError(f"column {field.name} is {field.dataType.simpleString()}, declared as {declared[field.name].simpleString()}")
    if any_width:
        return df

    def fit(name: str) -> F.Column:
        text = F.col(name)
        cut = F.when(F.length(F.rtrim(text)) <= MAX_TEXT, F.left(text, F.lit(MAX_TEXT)))
        too_wide = F.raise_error(F.concat(F.lit(f"{name} is wider than {MAX_TEXT} characters: "), text)).cast("string")
        return F.when(F.coalesce(F.length(text), F.lit(0)) <= MAX_TEXT, text).otherwise(F.coalesce(cut, too_wide)).alias(name)

    return df.select(*[fit(c) if isinstance(declared.get(c), T.StringType) else F.col(c) for c in df.columns])


def replace_relation(spark: SparkSession, name: str, create: str | None = None) -> None:
    """Take ``name`` out of the catalog and run ``create``.  Tables made here lie at a location of their own, so
    dropping one deletes no files; a table whose files would go is refused."""
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind == "MANAGED":
            raise ValueError(f"{name} is a managed table; dropping it would delete its files")
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {name}")
    if create:
        spark.sql(create)
