"""From raw documents to training sequences.

Documents pass quality rules, language identification, removal of near copies and
of benchmark leaks, and are packed into sequences.  ``run`` writes the result of
each stage to the shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria.llm.decontamination import find_leaks
from galleria.llm.jaccard_join import near_copies
from galleria.llm.language import identify_language, learn_profiles
from galleria.llm.packing import pack_documents
from galleria.llm.quality import apply_quality_rules
from galleria.llm.tables import broadcast_if_small, stored
from galleria.llm.tokens import tokenizer_file

#: Column that holds a stage's findings until it ends.
FOUND = "_found_by_stage"
#: Column with the file and the position of a row, which no other row has.
PLACE = "_place_of_row"
#: Labelled documents from which on their lowest scores tell how low a language's texts can score.
ENOUGH_LABELLED = 100


def _placed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``PLACE``; they are written first if they don't come from files."""
    try:
        return docs.withColumn(PLACE, F.struct("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        return _placed(stored(docs, "documents"))


def _without(placed: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose ``PLACE`` is not among ``dropped``."""
    return placed.join(broadcast_if_small(stored(dropped, "dropped")), PLACE, "left_anti").drop(PLACE)


def clean_by_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops rejected documents, and junk lines from the others."""
    kept = apply_quality_rules(docs, result_column=FOUND).where(F.col(FOUND)["kept"])
    clean = kept.withColumn("text", F.col(FOUND)["clean_text"])
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters, and those too unlike the labelled documents of their nearest language.

    The lowest score allowed lies as far below the score that 99% of a language's
    labelled documents reach as that lies below their median.  With few labelled
    documents, which score high on a profile made of themselves, it is 40% of the
    median.  Without any, all documents with letters stay.
    """
    placed = _placed(docs)
    found = identify_language(placed.select(PLACE, "text", "lang"), learn_profiles(docs), result_column=FOUND)
    scores = stored(found.select(PLACE, "lang", f"{FOUND}.*", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")), "language-scores")
    low, median = (F.percentile_approx("score", share) for share in (0.01, 0.5))
    lowest = F.when(F.count("*") >= ENOUGH_LABELLED, 2 * low - median).otherwise(0.4 * median)
    cutoffs = scores.where("lang = predicted").groupBy("predicted").agg(lowest.alias("lowest"))
    judged = scores.join(F.broadcast(cutoffs), "predicted", "left")
    return _without(placed, judged.where("NOT letters OR score < lowest").select(PLACE))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies: that with the smallest id, or the first stored of several.

    A document without an id stays only if none in its group has one.
    """
    placed = _placed(docs)
    rows = placed.select(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", PLACE).alias("row"), "text")
    copies = near_copies(rows, id_column="row").where("row <> component_id")
    return _without(placed, copies.select(f"row.{PLACE}"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain a test item of the benchmark."""
    return find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), result_column=FOUND).where(F.size(FOUND) == 0).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents that are left into sequences of at most 2048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", clean_by_quality),
    ("language identification", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of ``folder`` and returns the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
