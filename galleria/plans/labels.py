"""One spelling for every style, subject, nationality, country and city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria.catalogue import Catalogue
from galleria.plans.cleanup import dedupe_subject, over_clean
from galleria.sources.files import publish, table_path

#: Columns whose values are labels; each has spellings of its own.
LABEL_COLUMNS = (
    ("artist", "nationality"),
    ("artist", "style"),
    ("museum", "city"),
    ("museum", "country"),
    ("works", "style"),
    ("subject", "subject"),
)
SPELLINGS = "label_spellings"


def composed(text: Column) -> Column:
    """Non-null text with letters and their accents as one character where there is one (Unicode NFC).

    Calls the ICU library that Spark brings along for its collations.
    """
    return F.java_method(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False))


def label_spellings(cat: Catalogue) -> DataFrame:
    """Every distinct label in the clean catalogue with its standard spelling.

    The tidy form of a value has no outer blanks and composed accents.  Values whose
    tidy forms are equal in lower case are one label, and its standard is the tidy
    form that most rows have, or the first by code point among several.

    Returns table_name, column_name, value, standard and rows.  Rows are counted
    before anything else, so the rest handles distinct values only.
    """
    parts = [
        cat.clean[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows")
        for table, column in LABEL_COLUMNS
    ]
    values = parts[0]
    for part in parts[1:]:
        values = values.unionByName(part)
    values = values.withColumn("tidy", composed(F.trim("value"))).withColumn("label", F.lower("tidy"))
    label = ["table_name", "column_name", "label"]
    forms = values.groupBy(*label, "tidy").agg(F.sum("rows").alias("rows"))
    standards = forms.groupBy(*label).agg(F.min(F.struct(-F.col("rows"), "tidy")).alias("first")).select(*label, F.col("first.tidy").alias("standard"))
    return values.join(standards, label).select("table_name", "column_name", "value", "standard", "rows")


def standard_tables(cat: Catalogue, spellings: DataFrame) -> dict[str, DataFrame]:
    """The clean tables with every label in its standard spelling; tags that became equal are kept once.

    Only spellings that change anything are joined.  Read them from a written table,
    so that Spark knows their size and sends small ones to the data.
    """
    tables = dict(cat.clean.tables)
    changing = spellings.where(F.col("value") != F.col("standard"))
    for table, column in LABEL_COLUMNS:
        of_column = changing.where((F.col("table_name") == table) & (F.col("column_name") == column)).select(F.col("value").alias("__value"), F.col("standard").alias("__standard"))
        joined = tables[table].join(of_column, F.col(column) == F.col("__value"), "left")
        tables[table] = joined.withColumn(column, F.coalesce("__standard", column)).drop("__value", "__standard")
    return tables | {"subject": dedupe_subject(tables["subject"])}


def write_standard_catalogue(spark: SparkSession, cat: Catalogue, target: str) -> DataFrame:
    """Writes the spellings and the standardised clean catalogue below ``target``; returns the spellings.

    The eight tables are published together (``galleria.sources.files.latest_run``)
    once all are written.  Applied to its own output, this changes nothing.
    """
    root = target.rstrip("/")
    folder = publish(spark, {SPELLINGS: label_spellings(cat)}, f"{root}/spellings", tag="spellings")
    spellings = spark.read.parquet(table_path(folder, SPELLINGS))
    publish(spark, standard_tables(cat, spellings), f"{root}/catalogue", tag="standard")
    return spellings


# SQL statement (DuckDB, over the raw tables) of the spellings, for tests.
STANDARDISE_LABELS_SQL = over_clean("""
WITH spelled AS (
  SELECT 'artist' AS table_name, 'nationality' AS column_name, nationality AS value FROM artist
  UNION ALL SELECT 'artist', 'style', style FROM artist
  UNION ALL SELECT 'museum', 'city', city FROM museum
  UNION ALL SELECT 'museum', 'country', country FROM museum
  UNION ALL SELECT 'works', 'style', style FROM clean_works
  UNION ALL SELECT 'subject', 'subject', subject FROM clean_subject),
tidied AS (
  SELECT table_name, column_name, value, nfc_normalize(trim(value, ' ')) AS tidy, count(*) AS n
  FROM spelled WHERE value IS NOT NULL GROUP BY ALL),
forms AS (SELECT table_name, column_name, lower(tidy) AS label, tidy, sum(n) AS n FROM tidied GROUP BY ALL),
standards AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, column_name, label ORDER BY n DESC, tidy) AS place FROM forms)
SELECT t.table_name, t.column_name, t.value, s.tidy AS standard, t.n::BIGINT AS rows
FROM tidied t JOIN standards s ON s.table_name = t.table_name AND s.column_name = t.column_name AND s.label = lower(t.tidy)
WHERE s.place = 1
""")
