"""Quality rules for documents: clean line by line, then reject what lost too much."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
#: Characters that prose uses sparingly: more than one in ten marks a line as junk.
MARKS = SYMBOLS + "!{}[]=_~^\\/+@"
#: Separators between the entries of a menu, or at its end.
SEPARATOR = r"\s[|›»>·•](?=\s)|[|›»>·•]\s*$"
NAVIGATION = r"(\s[|›»>·•]\s.*){2}|[|›»>·•]\s*$"
#: Quotations in « » and » », and marks that close a quotation begun on an earlier line.
QUOTATION = r"«[^«»]*»|‹[^‹›]*›|(?<!\S)»(?=[^\s\xA0\u202F])[^«»]*(?<=[^\s\xA0\u202F])»|(?<=[^.][.!?,][\s\xA0\u202F]?)[»›]"
#: Mean length up to which the entries of a line are those of a menu.
ENTRY_LENGTH = 30
BOILERPLATE = (
    r"(?i)©|(?<!\p{L})(all rights reserved|licensed under|copyright|privacy policy|cookie policy|accept cookies"
    r"|terms of (use|service)|enable javascript|click here|sign up|log in|subscribe)(?!\p{L})"
)
#: A line with boilerplate is junk if it has at most so many words, or if the phrases make up this percentage of it.
BOILERPLATE_WORDS = 15
BOILERPLATE_PERCENT = 20


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it inside other functions."""
    return F.element_at(F.transform(F.array(value), body), 1)


def count_characters(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{SPACE}]+"), "")


def repeated_words(words: Column, window: int = 3) -> Column:
    """Number of words that lie in a run of ``window`` words found twice or more among ``words``.

    Runs are compared by 64-bit hashes.  Sorting them brings equal ones together;
    each repeated run then adds the words that the one before it did not cover.
    """

    def runs(hashes: Column) -> Column:
        keys = F.transform(hashes, lambda _, at: F.struct(F.xxhash64(*[F.get(hashes, at + k) for k in range(window)]).alias("run"), at.alias("at")))
        return F.slice(keys, 1, F.greatest(F.size(hashes) - (window - 1), F.lit(0)))

    def repeated(ordered: Column) -> Column:
        same = lambda at, run: F.coalesce(F.get(ordered, at)["run"] == run, F.lit(False))
        starts = F.transform(ordered, lambda item, at: F.when(same(at - 1, item["run"]) | same(at + 1, item["run"]), item["at"]))
        return F.sort_array(F.filter(starts, F.isnotnull))

    def covered(starts: Column) -> Column:
        added = F.transform(starts, lambda start, at: F.coalesce(F.least(start - F.get(starts, at - 1), F.lit(window)), F.lit(window)))
        return F.aggregate(added, F.lit(0).cast("long"), lambda total, words: total + words)

    return let(F.transform(words, lambda word: F.xxhash64(word)), lambda hashes: let(F.sort_array(runs(hashes)), lambda ordered: let(repeated(ordered), covered)))


def is_menu(line: Column) -> Column:
    """Whether separators cut a line into short entries; quotation marks around words are none."""
    plain = F.regexp_replace(F.regexp_replace(line, QUOTATION, ""), QUOTATION, "")  # again for quotations that held others
    return line.rlike(NAVIGATION) & plain.rlike(NAVIGATION) & (F.length(line) <= ENTRY_LENGTH * (F.regexp_count(plain, F.lit(SEPARATOR)) + 1))


def is_boilerplate(line: Column) -> Column:
    """Whether boilerplate phrases make up much of a line; a paragraph that mentions one is none."""
    phrases = F.length(line) - F.length(F.regexp_replace(line, BOILERPLATE, ""))
    return line.rlike(BOILERPLATE) & ((F.size(words_of(line)) <= BOILERPLATE_WORDS) | (100 * phrases >= BOILERPLATE_PERCENT * F.length(line)))


def line_fails(line: Column) -> Column:
    """Whether a line is junk by its punctuation, a menu or boilerplate; lines without text never are."""
    punctuation = 10 * count_characters(line, MARKS) > F.length(line)
    return punctuation | is_menu(line) | is_boilerplate(line)


def apply_quality_rules(
    documents: DataFrame, *, text_column: str = "text", min_words: int = 50, max_repeated_percent: int = 50, max_lost_percent: int = 40, result_column: str = "quality"
) -> DataFrame:
    """Adds measures, the cleaned text and the verdict of the quality rules to every document.

    Lines that fail a rule on punctuation, navigation or boilerplate are removed.
    A document is rejected if it has fewer than ``min_words`` words, if more than
    ``max_repeated_percent`` of them lie in repeated runs of three words, or if
    cleaning removes more than ``max_lost_percent`` of its characters.

    Adds one struct column, ``result_column``, that replaces a column of that name:
    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words``, ``base_failed`` (by the first two rules), ``kept`` and
    ``clean_text``.  A null text counts as empty and is rejected; its clean text
    is empty.  Everything runs on built-in functions, one row at a time.
    """
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    space = " \t\n\x0b\x0c\r"
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, space, "")) > 0)

    def judged(words: Column, written: Column) -> Column:
        n_words = F.size(words).cast("long")
        clean = F.array_join(F.filter(written, lambda line: ~line_fails(line)), "\n")
        return F.struct(
            n_words.alias("n_words"),
            F.length(F.translate(text, space, "")).cast("long").alias("word_chars"),
            count_characters(text, SYMBOLS).cast("long").alias("n_symbols"),
            (F.size(written) - F.size(F.array_distinct(written))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            clean.alias("clean_text"),
            F.length(F.array_join(written, "\n")).alias("n_chars"),
        )

    def decided(found: Column) -> Column:
        failed = (found["n_words"] < min_words) | (100 * found["n_repeat_words"] > max_repeated_percent * found["n_words"])
        lost = 100 * (found["n_chars"] - F.length(found["clean_text"])) > max_lost_percent * found["n_chars"]
        measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
        return F.struct(*[found[name].alias(name) for name in measures], failed.alias("base_failed"), (~failed & ~lost).alias("kept"), found["clean_text"].alias("clean_text"))

    quality = let(let(words_of(text), lambda words: let(lines, lambda written: judged(words, written))), decided)
    # As a generated row, the result is not computed again for a filter on it.
    others = [F.col(f"`{name}`") for name in documents.columns if name != result_column]
    return documents.select(*others, F.explode_outer(F.array(quality)).alias(result_column))
