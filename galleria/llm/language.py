"""Language identification by rank-order n-gram profiles."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galleria.llm.batches import slices, texts

#: Most frequent n-grams kept of a document and of a language.
PROFILE = 400
#: Rows per language that profiles are learned from at most, about; all rows below that.
LEARNED_ROWS = 5000
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """Lower-case code of every letter by its code point, 0 for anything else."""
    folded = np.zeros(0x110000, np.uint64)
    for code in range(0x110000):
        if (letter := chr(code)).isalpha():
            folded[code] = ord(letter.lower()[0])
    return folded


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three characters in the whole text, as numbers in ascending order, and their counts.

    Letters count in lower case; all else is a gap that n-grams may begin or end with.
    """
    letters = np.concatenate(([0], _letters()[np.frombuffer(text.encode("utf-32-le"), "<u4")], [0])).astype(np.uint64)
    pairs = letters[:-1] << np.uint64(21) | letters[1:]
    triples = pairs[:-1] << np.uint64(21) | letters[2:]
    found = [letters[letters > 0], pairs[(letters[:-1] > 0) | (letters[1:] > 0)], triples[letters[1:-1] > 0]]
    return np.unique(np.concatenate(found), return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, equal counts by number."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


@dataclass
class Profiles:
    """Ranks of n-grams by language: row i has those of ``grams[i]``, ``size`` where a language lacks it."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def predict(self, text: str) -> tuple[str, float]:
        """The language whose profile is nearest by out-of-place distance, and 1 less that distance's share of the largest possible one."""
        grams, counts = ngrams(text)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        own = ranked(grams, counts, self.size)
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        known = self.grams[at] == own
        places = np.abs(self.ranks[at[known]] - np.flatnonzero(known)[:, None])
        distances = places.sum(axis=0) + self.size * int((~known).sum())
        best = int(np.argmin(distances))
        return self.languages[best], 1.0 - float(distances[best]) / (self.size * len(own))


def learn_profiles(
    labelled: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang", size: int = PROFILE, learned_rows: int = LEARNED_ROWS
) -> Profiles:
    """Profiles of the languages in ``labelled``, from whole texts.

    Where a language has more than ``learned_rows`` rows, about that many are
    taken, chosen by the hash of their id.  Rows without a text or language are
    left out; repeated rows count as often as they occur.  Only the profiles
    reach the driver.
    """
    rows = labelled.select(
        F.col(f"`{language_column}`").alias("language"), F.col(f"`{text_column}`").alias("text"), F.pmod(F.xxhash64(F.col(f"`{id_column}`")), F.lit(1 << 20)).alias("draw")
    ).dropna(subset=["language", "text"])
    sizes = rows.groupBy("language").count()
    share = sizes.select("language", (F.lit(float(learned_rows << 20)) / F.col("count")).alias("share"))
    drawn = rows.join(F.broadcast(share), "language").where("draw < share").select("language", "text")

    def count(batches):
        for batch in slices(batches, "text"):
            names, parts = np.array(batch.column("language").to_pylist(), object), [ngrams(text) for text in texts(batch, "text")]
            for language in set(names):
                own = [part for name, part in zip(names, parts) if name == language]
                grams, place = np.unique(np.concatenate([g for g, _ in own]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([c for _, c in own]), len(grams)).astype(np.int64)
                yield pa.record_batch([pa.array([language] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(counts)], ["language", "gram", "count"])

    totals = drawn.mapInArrow(count, "language string, gram long, count long").groupBy("language", "gram").agg(F.sum("count").alias("count"))
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("count"), "gram"))
    top = totals.withColumn("rank", rank).where(F.col("rank") <= size).select("language", "gram", "rank").collect()
    languages = sorted({row["language"] for row in top})
    grams = np.unique(np.array([row["gram"] for row in top], np.uint64))
    ranks = np.full((len(grams), len(languages)), size, np.int64)
    for row in top:
        ranks[np.searchsorted(grams, np.uint64(row["gram"])), languages.index(row["language"])] = row["rank"] - 1
    return Profiles(languages, grams, ranks, size)


def identify_language(documents: DataFrame, profiles: Profiles, *, text_column: str = "text", result_column: str = "language") -> DataFrame:
    """Adds ``result_column`` (a struct of ``predicted`` and ``score``) from the whole text alone.

    ``predicted`` is ``und`` with score 0 if the text is null or has no letter, or
    if no profiles were learned; equal distances go to the first language by name.
    A column of that name is replaced.
    """

    @F.pandas_udf("predicted string, score double")
    def predict(column: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.predict(text or "") for text in column], columns=["predicted", "score"])

    return documents.withColumn(result_column, predict(F.col(f"`{text_column}`")))


def is_held_out(doc_id: Column) -> Column:
    """Whether a row is kept out of learning to measure accuracy: a third of all ids, by their checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1
