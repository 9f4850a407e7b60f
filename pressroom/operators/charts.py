"""Chart configurations: typed fields, validation, dimensions, pretty printing, facets, browsing."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pressroom.functions import jsonx

# Rows a browse request returns at most.
ROW_LIMIT = 6000
# Facet values kept per facet by default.
FACET_K = 30


def chart_config_fields(charts: DataFrame) -> DataFrame:
    """One row per chart with typed fields of its JSON config (NULL when absent or mistyped)."""
    v = jsonx.parse_object(F.col("config"))
    dims = jsonx.get_array(v, "$.dimensions")
    return charts.select(
        F.col("id").alias("chartId"),
        v.isNotNull().alias("validJson"),
        jsonx.get_string(v, "$.slug").alias("configSlug"),
        jsonx.get_string(v, "$.title").alias("configTitle"),
        jsonx.get_string(v, "$.type").alias("chartType"),
        jsonx.get_boolean(v, "$.isPublished").alias("isPublished"),
        jsonx.get_boolean(v, "$.hasMapTab").alias("hasMapTab"),
        jsonx.get_string(v, "$.originUrl").alias("originUrl"),
        F.when(dims.isNotNull(), F.size(dims)).cast("int").alias("nDimensions"),
    )


def chart_config_validation(charts: DataFrame) -> DataFrame:
    """First failed check per chart: invalid_json, id_mismatch, slug_mismatch, no_dimensions."""
    v = jsonx.parse_object(F.col("config"))
    cfg_id = jsonx.get_integer(v, "$.id")
    slug_type = jsonx.json_type(v, "$.slug")
    cfg_slug = jsonx.get_string(v, "$.slug")
    slug_absent = slug_type.isNull() | (slug_type == "VOID")
    slug_ok = F.when(slug_absent, F.col("slug").isNull()).otherwise(
        F.coalesce((slug_type == "STRING") & (cfg_slug == F.col("slug")), F.lit(False))
    )
    dims = jsonx.get_array(v, "$.dimensions")
    reason = (
        F.when(v.isNull(), "invalid_json")
        .when(cfg_id.isNull() | (cfg_id != F.col("id")), "id_mismatch")
        .when(~slug_ok, "slug_mismatch")
        .when(dims.isNull() | (F.size(dims) == 0), "no_dimensions")
    )
    return charts.select(F.col("id").alias("chartId"), reason.alias("reason")).filter(F.col("reason").isNotNull())


def chart_dimensions(charts: DataFrame) -> DataFrame:
    """One row per configured dimension: the variables each chart plots."""
    dims = jsonx.get_array(jsonx.parse_object(F.col("config")), "$.dimensions")
    d = charts.select(F.col("id").alias("chartId"), F.posexplode(dims).alias("position", "d"))
    return d.select(
        "chartId",
        F.col("position").cast("int"),
        jsonx.get_string(F.col("d"), "$.property").alias("property"),
        jsonx.get_integer(F.col("d"), "$.variableId").alias("variableId"),
    )


def chart_data(charts: DataFrame, values: DataFrame) -> DataFrame:
    """The values behind each published chart, every entity and year of each variable it plots."""
    published = charts.filter(jsonx.get_boolean(jsonx.parse_object(F.col("config")), "$.isPublished"))
    plotted = chart_dimensions(published).select("chartId", "variableId").filter("variableId is not null").distinct()
    return plotted.join(values, "variableId").select("chartId", "variableId", "entityId", "year", "value")


def charts_missing_variables(dimensions: DataFrame, variables: DataFrame) -> DataFrame:
    ids = variables.select(F.col("id").alias("variableId"))
    return dimensions.filter(F.col("variableId").isNotNull()).join(ids, "variableId", "left_anti").select(
        "chartId", "position", "variableId"
    )


def unused_variables(variables: DataFrame, dimensions: DataFrame) -> DataFrame:
    used = dimensions.select(F.col("variableId").alias("id")).filter(F.col("id").isNotNull())
    return variables.join(used, "id", "left_anti").select("id", "name", "datasetId")


def pretty_json_text(text: str | None, indent: str = "  ") -> str | None:
    """Re-indent JSON text, one member or element per line, keeping every token as written.

    Members keep their order, duplicates and spelling because the text is re-laid rather than
    parsed into a dictionary; invalid JSON gives None.
    """
    if text is None:
        return None
    try:
        json.loads(text)
    except ValueError:
        return None
    out: list[str] = []
    depth, i, n = 0, 0, len(text)
    while i < n:
        ch = text[i]
        if ch == '"':
            j = i + 1
            while True:
                k = text.index('"', j)
                b = k - 1
                while text[b] == "\\":
                    b -= 1
                if (k - 1 - b) % 2 == 0:
                    break
                j = k + 1
            out.append(text[i : k + 1])
            i = k + 1
        elif ch in "{[":
            j = i + 1
            while j < n and text[j] in " \t\r\n":
                j += 1
            if j < n and text[j] == ("}" if ch == "{" else "]"):
                out.append(ch + text[j])
                i = j + 1
            else:
                depth += 1
                out.append(ch + "\n" + indent * depth)
                i += 1
        elif ch in "}]":
            depth -= 1
            out.append("\n" + indent * depth + ch)
            i += 1
        elif ch == ",":
            out.append(",\n" + indent * depth)
            i += 1
        elif ch == ":":
            out.append(": ")
            i += 1
        elif ch in " \t\r\n":
            i += 1
        else:
            j = i
            while j < n and text[j] not in " \t\r\n,:]}":
                j += 1
            out.append(text[i:j])
            i = j
    return "".join(out)


@F.pandas_udf(StringType())
def pretty_json(texts: pd.Series) -> pd.Series:
    return texts.map(pretty_json_text)


def chart_config_pretty(charts: DataFrame) -> DataFrame:
    """Each chart's config re-indented for reading; NULL for invalid JSON."""
    return charts.select(F.col("id").alias("chartId"), pretty_json(F.col("config")).alias("pretty"))


def facet_counts(df: DataFrame, columns: list[str], k: int = FACET_K) -> DataFrame:
    """The k commonest non-NULL values of each column, ties by value in binary order.

    Values are compared as text.  The rank filter lets Spark cut each facet to k rows per task
    before the final shuffle, so a facet with millions of distinct values stays cheap.
    """
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    long = as_text.unpivot([], columns, "facet", "value").filter(F.col("value").isNotNull())
    counts = long.groupBy("facet", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("facet").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "facet", "value", "n", F.col("rank").cast("int")
    )


def chart_facets(fields: DataFrame, k: int = FACET_K) -> DataFrame:
    f = fields.select(
        "chartType",
        F.when(F.col("isPublished").isNotNull(), F.when(F.col("isPublished"), "true").otherwise("false")).alias("isPublished"),
        F.when(F.col("hasMapTab").isNotNull(), F.when(F.col("hasMapTab"), "true").otherwise("false")).alias("hasMapTab"),
    )
    return facet_counts(f, ["chartType", "isPublished", "hasMapTab"], k)


def browse_table(df: DataFrame, order: list[Column], limit: int = ROW_LIMIT) -> DataFrame:
    """Rows in the table's default order, capped at the row limit (a top-k, not a full sort)."""
    return df.orderBy(*order).limit(limit)


def browse_by_hint(df: DataFrame, table: str, limit: int = ROW_LIMIT) -> DataFrame:
    """Browse any catalog table in its default order (its sort key descending, then the other
    columns as tie-breakers), capped at the row limit."""
    from pressroom.operators.metadata import TABLE_HINTS

    key = TABLE_HINTS[table]["sort"]
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c != key]
    return browse_table(df, [F.col(key).desc(), *rest], limit)


def browse_charts(charts: DataFrame, limit: int = ROW_LIMIT) -> DataFrame:
    return browse_table(charts.select("id", "slug", "title"), [F.col("id").desc()], limit)
