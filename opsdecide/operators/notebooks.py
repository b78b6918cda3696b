"""Parsing analysis notebooks (``.ipynb`` JSON) into cells and auditing each notebook.

Files are read whole, one row per file, and parsed as Spark VARIANT values,
so a cell's text may be a string or a list of strings, and a file that is
not a notebook yields an error row instead of failing the job.  Cells are
exploded into rows; the audit groups them back per notebook (a notebook is
a bounded group of cells).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MARKDOWN_TO_CODE = 0.3


def read_notebook_files(spark: SparkSession, path: str) -> DataFrame:
    """(path, text) per file under ``path`` (a folder or glob of notebooks)."""
    return (spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(path)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text")))


def _text(v: Column) -> Column:
    """A notebook text field, stored either as a string or as a list of strings."""
    as_list = F.try_variant_get(v, "$", "array<string>")
    return F.coalesce(F.array_join(as_list, ""), F.try_variant_get(v, "$", "string"))


def notebook_cells(files: DataFrame) -> DataFrame:
    """One row per cell: type, source , output text, plot, error, count.

    Notebooks without cells and files that are no notebooks give one row
    without a cell; the latter have ``error`` set.
    """
    nb = files.select("path", F.try_parse_json("text").alias("nb"))
    cells = F.try_variant_get("nb", "$.cells", "array<variant>")
    ok = nb.withColumn("_cells", cells)
    bad = ok.filter(F.col("_cells").isNull()).select(
        "path", F.lit(None).cast("int").alias("cell_index"), F.lit(None).cast("string").alias("cell_type"),
        F.lit(None).cast("string").alias("source"), F.lit(None).cast("string").alias("output_text"),
        F.lit(None).cast("boolean").alias("has_plot"), F.lit(None).cast("boolean").alias("has_error"),
        F.lit(None).cast("bigint").alias("execution_count"), F.lit("not a notebook").alias("error"))
    rows = ok.filter(F.col("_cells").isNotNull()).select("path", F.posexplode_outer("_cells").alias("cell_index", "c"))
    ctype = F.try_variant_get("c", "$.cell_type", "string")
    outputs = F.coalesce(F.try_variant_get("c", "$.outputs", "array<variant>"), F.array().cast("array<variant>"))
    out_text = F.array_join(F.transform(outputs, lambda o: F.coalesce(
        _text(F.try_variant_get(o, "$.text", "variant")),
        _text(F.try_variant_get(o, "$.data['text/plain']", "variant")),
        F.try_variant_get(o, "$.evalue", "string"), F.lit(""))), "\n")
    source = _text(F.try_variant_get("c", "$.source", "variant"))
    return rows.select(
        "path", F.col("cell_index").cast("int"), ctype.alias("cell_type"),
        source.alias("source"),
        out_text.alias("output_text"),
        F.exists(outputs, lambda o: F.try_variant_get(o, "$.data['image/png']", "string").isNotNull())
        .alias("has_plot"),
        F.exists(outputs, lambda o: F.try_variant_get(o, "$.output_type", "string") == "error").alias("has_error"),
        F.try_variant_get("c", "$.execution_count", "bigint").alias("execution_count"),
        F.lit(None).cast("string").alias("error"),
        F.size(outputs).alias("n_outputs"),
    ).unionByName(bad.withColumn("n_outputs", F.lit(None).cast("int")))


def notebook_audit(cells: DataFrame) -> DataFrame:
    """Per notebook: title, level 1-3 headings, counts, an ordered digest and quality flags."""
    ok = cells.filter(F.col("error").isNull())
    md = F.col("cell_type") == "markdown"
    code = F.col("cell_type") == "code"
    per = ok.groupBy("path").agg(
        F.count("cell_index").alias("cells"),
        F.count_if(code).alias("code_cells"),
        F.count_if(md).alias("markdown_cells"),
        F.count_if(code & (F.coalesce(F.col("n_outputs"), F.lit(0)) == 0)).alias("code_without_output"),
        F.count_if(F.col("has_error")).alias("error_cells"),
        F.count_if(F.col("has_plot")).alias("plot_cells"),
        F.sort_array(F.collect_list(F.when(F.col("cell_index").isNotNull(), F.struct("cell_index", "cell_type", "source"))))
        .alias("_cells"))
    md_text = F.array_join(F.transform(F.filter("_cells", lambda c: c["cell_type"] == "markdown"),
                                       lambda c: c["source"]), "\n")
    headings = F.regexp_extract_all(md_text, F.lit(r"(?m)^#{1,3}\s+(.+)$"), 1)
    title = F.coalesce(F.regexp_extract(md_text, r"(?m)^#\s+(.+)$", 1), F.lit(""))
    first_md = F.try_element_at(F.filter("_cells", lambda c: c["cell_type"] == "markdown"), F.lit(1))["source"]
    first_line = F.substring_index(F.coalesce(first_md, F.lit("")), "\n", 1)
    digest = F.array_join(F.transform("_cells", lambda c: F.concat(
        F.lit("["), c["cell_type"], F.lit("] "), F.coalesce(c["source"], F.lit("")))), "\n")
    errors = cells.filter(F.col("error").isNotNull()).select(
        "path", F.lit(None).cast("string").alias("title"), F.lit(None).cast("array<string>").alias("headings"),
        *[F.lit(None).cast("bigint").alias(c) for c in ("cells", "code_cells", "markdown_cells",
                                                        "code_without_output", "error_cells", "plot_cells")],
        F.lit(None).cast("string").alias("digest"), F.lit(None).cast("array<string>").alias("flags"), "error")
    flags = F.filter(F.array(
        F.when(F.col("code_cells") == 0, F.lit("no_code")),
        F.when(F.col("markdown_cells") == 0, F.lit("no_markdown")),
        F.when(F.col("markdown_cells") < MARKDOWN_TO_CODE * F.col("code_cells"), F.lit("little_markdown")),
        F.when(F.col("code_without_output") > 0, F.lit("code_without_output")),
        F.when(F.col("error_cells") > 0, F.lit("errors"))), lambda f: f.isNotNull())
    out = per.select(
        "path", F.when(title != "", title).otherwise(first_line).alias("title"), headings.alias("headings"),
        *[F.col(c).cast("bigint").alias(c) for c in ("cells", "code_cells", "markdown_cells",
                                                     "code_without_output", "error_cells", "plot_cells")],
        digest.alias("digest"), flags.alias("flags"), F.lit(None).cast("string").alias("error"))
    return out.unionByName(errors)
