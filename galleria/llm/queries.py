"""The corpus operations applied to the whole tables in a folder.

Every function takes a Spark session and the folder with ``documents.parquet``,
``pages.parquet`` and ``benchmark.parquet``, and returns one small row per
document, page or piece: enough to audit an operation without its texts or files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria.llm.decontamination import find_leaks
from galleria.llm.jaccard_join import near_copies
from galleria.llm.language import identify_language, is_held_out, learn_profiles
from galleria.llm.mixing import mix_sources, source_targets
from galleria.llm.packing import pack_documents
from galleria.llm.quality import apply_quality_rules
from galleria.llm.sharding import assign_shards, number_slots
from galleria.llm.tables import broadcast_if_small, stored, totals_before
from galleria.llm.token_counts import prefix_token_counts
from galleria.llm.token_files import read_token_files, write_token_files
from galleria.llm.tokens import tokenizer_file
from galleria.llm.warc import read_warc, write_warc
from galleria.workspace import fresh_folder

#: Longest sequence that a model is trained on, in tokens.
CONTEXT = 2048


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as sequences of powers of two, with the checksum of each piece's ids."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"), max_length=CONTEXT)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    counts = prefix_token_counts(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT).alias("over_limit"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of all documents to files and reads every document back."""
    path = fresh_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Every document's shard and place in it; shards have nearly equal bytes and hold equal texts together."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", text.alias("text"), (F.octet_length(text) + 16).cast("long").alias("size"))
    placed = assign_shards(rows, shards, key=F.col("text"), size=F.col("size"))
    checksums = placed.select("doc_id", "size", F.crc32(F.col("text").cast("binary")).alias("text_crc32"), "shard")
    return number_slots(checksums, order="doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark's test items, one row per document and item."""
    found = find_leaks(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    leak = found.select("doc_id", F.explode("leaks").alias("leak"))
    return leak.select("doc_id", F.col("leak.item").alias("item_id"), F.col("leak.score").alias("score"), F.col("leak.question_overlap").alias("overlap"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"))


def warc_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to WARC bundles and reads every record back."""
    path = fresh_folder(spark, "warc")
    write_warc(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_warc(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(is_held_out(F.col("doc_id")), F.lit(False))
    profiles = learn_profiles(documents.where(~is_held_out(F.col("doc_id"))))
    found = identify_language(documents.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.predicted").alias("lang_pred"), "language.score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    judged = apply_quality_rules(spark.read.parquet(f"{folder}/documents.parquet"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("doc_id", *[f"quality.{name}" for name in measures])


def document_mix(spark: SparkSession, folder: str, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """How many words of every document a mix takes in which the sources, in order of their names, have these weights in turn."""
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    sized = stored(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", size.alias("size")), "document-sizes")
    names = totals_before(sized.select("source", F.col("source").isNull().alias("missing")).distinct(), ["missing", "source"], F.lit(1), "place")
    targets = source_targets(sized, names.select("source", F.get(F.array(*map(F.lit, weights)), F.col("place") % len(weights)).alias("weight")))
    taken = mix_sources(sized, targets).groupBy("row").agg(F.sum("words").alias("taken"))
    sources = broadcast_if_small(targets.withColumnRenamed("source", "of_source"))
    found = sized.join(taken, "row", "left").join(sources, F.col("source").eqNullSafe(F.col("of_source")))
    return found.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
