"""Allow or block web pages by URL: explicit rules first, then a trained classifier."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galleria.workspace import fresh_folder

#: (host, path, verdict): holds for the host and its subdomains, for URL paths that start with ``path``.
Rule = tuple[str, str, str]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _features(column: str, size: int, bits: int) -> list:
    """Stages that count hashed character n-grams of a column."""
    return [
        RegexTokenizer(inputCol=column, outputCol=f"{column}_characters", pattern="(?s).", gaps=False, toLowercase=False),
        NGram(inputCol=f"{column}_characters", outputCol=f"{column}_grams", n=size),
        HashingTF(inputCol=f"{column}_grams", outputCol=f"{column}_counts", numFeatures=1 << bits, binary=True),
    ]


def train_url_model(labelled: DataFrame, *, url_column: str = "url", label_column: str = "blocked", gram: int = 3, bits: int = 14, penalty: float = 0.01, iterations: int = 20) -> PipelineModel:
    """Logistic regression on hashed character n-grams of host and path.

    ``labelled`` is a small table of URLs with 1 for those to block and 0 for the
    others; rows without a label are left out, repeated rows weigh more.  The
    model has a fixed size of 2 * 2**bits weights.  It is saved and loaded again,
    because a model that was just fitted refers to its training session and cannot
    always be sent to tasks.
    """
    rows = _parts(labelled.select(F.col(f"`{url_column}`").alias("url"), F.col(f"`{label_column}`").cast("double").alias("label")).dropna(subset=["label"]))
    stages = [
        *_features("host_text", gram, bits),
        *_features("path_text", gram, bits),
        VectorAssembler(inputCols=["host_text_counts", "path_text_counts"], outputCol="features"),
        LogisticRegression(regParam=penalty, standardization=False, maxIter=iterations),
    ]
    path = fresh_folder(labelled.sparkSession, "url-model")
    Pipeline(stages=stages).fit(rows.coalesce(1)).save(path)
    return PipelineModel.load(path)


def _parts(rows: DataFrame) -> DataFrame:
    """Host and path with a mark at both ends, so that n-grams know where a name begins and ends."""
    mark = F.lit("|")
    return rows.withColumn("host_text", F.concat(mark, host_of(F.col("url")), mark)).withColumn("path_text", F.concat(mark, path_of(F.col("url")), mark))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Text (host and path) and verdict of the longest rule that fits, both null if none does."""
    ordered = sorted(rules, key=lambda rule: (-len(rule[0] + rule[1]), rule))
    fits = [((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(start)) for name, start, _ in ordered]

    def first(values: list[str]) -> Column:
        return F.coalesce(*[F.when(fit, F.lit(value)) for fit, value in zip(fits, values)], F.lit(None).cast("string"))

    return first([name + start for name, start, _ in ordered]), first([verdict for *_, verdict in ordered])


def judge_urls(pages: DataFrame, model: PipelineModel, rules: Sequence[Rule] = (), *, id_column: str = "page_id", url_column: str = "url", threshold: float = 0.5) -> DataFrame:
    """Verdict for every URL: the longest fitting rule's, or else the model's.

    Returns the id column, ``url``, ``host``, ``path``, ``rule`` (null if none
    fits), ``block_probability`` and ``verdict`` (``allow`` or ``block``).  A null
    URL or one without ``://`` has an empty host and path, fits no rule and gets
    the model's verdict on nothing.  Repeated rows are judged alike; other columns
    are not read.  Rows do not move between tasks.
    """
    rows = _parts(pages.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{url_column}`").alias("url")))
    scored = model.transform(rows).withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    probability = F.element_at(vector_to_array("probability"), 2)
    learned = F.when(probability >= threshold, "block").otherwise("allow")
    return scored.select(
        F.col("id").alias(id_column), "url", "host", "path", rule.alias("rule"), probability.alias("block_probability"), F.coalesce(verdict, learned).alias("verdict")
    )
