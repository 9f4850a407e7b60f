"""Public and admin URLs of catalog entities, and admin URLs behind foreign-key link paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.functions.urls import ADMIN, SITE, strip_space

# Admin URL template per table part of a /db/table/id link path; {id} is the id part.
FOREIGN_KEY_TEMPLATES = {
    "charts": ADMIN + "/admin/charts/{id}/edit",
    "variables": ADMIN + "/admin/variables/{id}",
    "datasets": ADMIN + "/admin/datasets/{id}",
    "tags": ADMIN + "/admin/tags/{id}",
    "posts_gdocs": ADMIN + "/admin/gdocs/{id}/preview",
}

# Public or admin URL per kind of entity.
ENTITY_TEMPLATES = {
    "chart_slug": SITE + "/grapher/{id}",
    "chart": FOREIGN_KEY_TEMPLATES["charts"],
    "variable": FOREIGN_KEY_TEMPLATES["variables"],
    "dataset": FOREIGN_KEY_TEMPLATES["datasets"],
    "tag": FOREIGN_KEY_TEMPLATES["tags"],
    "post": SITE + "/{id}",
    "gdoc": FOREIGN_KEY_TEMPLATES["posts_gdocs"],
}


def _template(tpl: str, value) -> F.Column:
    head, tail = tpl.split("{id}")
    return F.concat(F.lit(head), value, F.lit(tail))


def entity_urls(charts: DataFrame, variables: DataFrame, datasets: DataFrame, tags: DataFrame, unified: DataFrame, current: DataFrame) -> DataFrame:
    """(entity, value, url) for every chart slug and id, variable, dataset, tag, post slug and GDocs id."""
    sources = {
        "chart_slug": charts.select(F.col("slug").alias("value")),
        "chart": charts.select(F.col("id").cast("string").alias("value")),
        "variable": variables.select(F.col("id").cast("string").alias("value")),
        "dataset": datasets.select(F.col("id").cast("string").alias("value")),
        "tag": tags.select(F.col("id").cast("string").alias("value")),
        "post": unified.select(F.col("slug").alias("value")),
        "gdoc": current.select(F.col("id").alias("value")),
    }
    out = None
    for entity, df in sources.items():
        rows = df.filter(F.col("value").isNotNull() & (strip_space(F.col("value")) != "")).select(
            F.lit(entity).alias("entity"), "value", _template(ENTITY_TEMPLATES[entity], F.col("value")).alias("url")
        )
        out = rows if out is None else out.unionByName(rows)
    return out.distinct()


def foreign_key_url(path) -> F.Column:
    """Admin URL of a '/db/table/id' link path: split at the last '/', table part after the
    leading '/'.  Unknown tables and paths without a leading '/' give NULL."""
    p = F.col(path) if isinstance(path, str) else path
    table_part = F.regexp_extract(p, r"^/(.*)/[^/]*$", 1)
    id_part = F.regexp_extract(p, r"/([^/]*)$", 1)
    url = None
    for table, tpl in FOREIGN_KEY_TEMPLATES.items():
        cond = p.startswith("/") & (table_part == f"catalog/{table}")
        url = F.when(cond, _template(tpl, id_part)) if url is None else url.when(cond, _template(tpl, id_part))
    return url


def foreign_key_urls(variables: DataFrame, chart_tags: DataFrame, db: str = "catalog") -> DataFrame:
    """Foreign-key link paths rendered for variables and chart-tag rows, mapped to admin URLs."""
    def paths(df: DataFrame, col: str, table: str) -> DataFrame:
        return df.filter(F.col(col).isNotNull()).select(F.concat(F.lit(f"/{db}/{table}/"), F.col(col).cast("string")).alias("path"))

    p = (
        paths(variables, "datasetId", "datasets")
        .unionByName(paths(variables, "sourceId", "sources"))
        .unionByName(paths(chart_tags, "chartId", "charts"))
        .unionByName(paths(chart_tags, "tagId", "tags"))
        .distinct()
    )
    return p.select(
        "path",
        F.regexp_extract("path", r"^/(.*)/[^/]*$", 1).alias("tablePart"),
        F.regexp_extract("path", r"/([^/]*)$", 1).alias("idPart"),
        foreign_key_url(F.col("path")).alias("url"),
    )


# URL template per column key, for decorating result tables.  A key is ".table.column" or
# ".column"; the table form is tried first.  {v} is the cell value, unencoded.
COLUMN_URL_RULES = {
    ".charts.slug": SITE + "/grapher/{id}",
    ".slug": SITE + "/grapher/{id}",
    ".chartSlug": SITE + "/grapher/{id}",
    ".grapherSlug": SITE + "/grapher/{id}",
    ".charts.id": ADMIN + "/admin/charts/{id}/edit",
    ".chartId": ADMIN + "/admin/charts/{id}/edit",
    ".grapherId": ADMIN + "/admin/charts/{id}/edit",
    ".variables.id": ADMIN + "/admin/variables/{id}",
    ".variableId": ADMIN + "/admin/variables/{id}",
    ".datasets.id": ADMIN + "/admin/datasets/{id}",
    ".datasetId": ADMIN + "/admin/datasets/{id}",
    ".tags.id": ADMIN + "/admin/tags/{id}",
    ".tagId": ADMIN + "/admin/tags/{id}",
    ".posts.slug": SITE + "/{id}",
    ".posts_gdocs.slug": SITE + "/{id}",
    ".postSlug": SITE + "/{id}",
    ".posts_unified.slug": SITE + "/{id}",
    ".posts_unified_with_content.slug": SITE + "/{id}",
    ".posts_gdocs.id": ADMIN + "/admin/gdocs/{id}/preview",
}


def url_rule(table: str, column: str) -> str | None:
    """Template for a column of a table, table-qualified key first; None when no rule applies."""
    return COLUMN_URL_RULES.get(f".{table}.{column}") or COLUMN_URL_RULES.get(f".{column}")


def with_entity_urls(df: DataFrame, table: str, suffix: str = "_url") -> DataFrame:
    """Adds ``<column>_url`` for every column a URL rule recognises; blank values get no URL.

    Text columns without a rule get one too: it links cells that hold a '/db/table/id' path and is NULL for all
    others.  Rules are resolved once on the driver from the column names, so the result is one
    projection of literal concatenations.
    """
    out = df
    for column, kind in df.dtypes:
        tpl = url_rule(table, column)
        if tpl is not None:
            v = F.col(column).cast("string")
            out = out.withColumn(column + suffix, F.when(v.isNotNull() & (strip_space(v) != ""), _template(tpl, v)))
        elif kind == "string":
            out = out.withColumn(column + suffix, foreign_key_url(column))
    return out


#: What the columns of the catalog's own tables name, by table and column.
CATALOG_LINKS = {
    "posts": {"slug": "post", "gdocSuccessorId": "gdoc"},
    "posts_gdocs": {"id": "gdoc", "slug": "post"},
    "charts": {"id": "chart", "slug": "chart_slug"},
    "chart_slug_redirects": {"slug": "chart_slug", "chart_id": "chart"},
    "chart_tags": {"chartId": "chart", "tagId": "tag"},
    "post_tags": {"tag_id": "tag"},
    "tags": {"id": "tag", "parentId": "tag"},
    "datasets": {"id": "dataset"},
    "sources": {"datasetId": "dataset"},
    "variables": {"id": "variable", "datasetId": "dataset"},
}


def table_cell_links(tables: dict[str, DataFrame]) -> DataFrame:
    """(tableName, columnName, value, url) for every distinct cell of ``tables`` that names a page.

    A cell is linked whether or not what it names exists.  Each table is read once, for its linked columns only.
    """
    out = None
    for table, df in tables.items():
        links = CATALOG_LINKS[table]
        cells = [F.struct(F.lit(c).alias("columnName"), F.col(c).cast("string").alias("value"), F.lit(ENTITY_TEMPLATES[e]).alias("form")) for c, e in links.items()]
        rows = df.select(F.lit(table).alias("tableName"), F.explode(F.array(*cells)).alias("cell")).select("tableName", "cell.*")
        out = rows if out is None else out.unionByName(rows)
    distinct = out.filter(strip_space("value") != "").distinct()
    head, tail = (F.split_part("form", F.lit("{id}"), F.lit(i)) for i in (1, 2))
    return distinct.select("tableName", "columnName", "value", F.concat(head, "value", tail).alias("url"))
