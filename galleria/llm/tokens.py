"""Token ids of whole texts, with every distinct piece of text encoded once per task.

The vocabularies this serves split a text into words by a pattern before they
merge characters, so the encoding of a text is the encodings of its parts in a
row wherever a cut cannot fall inside a word:

* before white space that follows something else,
* between a letter and a comma, full stop or line break,
* between a single line break and a letter.

Words repeat, so most parts are looked up instead of encoded.
``splits_into_words`` tells whether a tokenizer file has that form; other files
are applied to whole texts.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from threading import Timer

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from galleria.llm.prefix_table import PrefixTable

_LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
_INSIDE = re.compile(rf"(?<=[{_LETTER}])(?=[,.\n])|(?<=\S\n)(?=[{_LETTER}])")
_WORD = re.compile(f" ?[{_LETTER}]+")
_BEFORE_SPACE = re.compile(r"(?<=\S)(?=[ \t\r\n])")

#: Bytes of words and their values that a task remembers as recent; at most as many older ones stay beside them.
WORD_BYTES = 64 << 20
#: Bytes that Python needs for a remembered word and its value besides their content.
ENTRY_BYTES = 130
#: Prefixes whose counts a task remembers.
REMEMBERED = 1_000_000
#: Seconds for which a worker without a task that encodes remembers them.
KEPT_SECONDS = 10.0
#: Characters up to which the prefixes of a part are counted one by one.
SHORT_PART = 24


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or else in the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share(spark: SparkSession, path: str):
    """The tokenizer file's content as a broadcast value, so that executors need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def splits_into_words(config: str) -> bool:
    """Whether the tokenizer described by ``config`` splits by a word pattern and can be applied to parts."""
    parts = json.loads(config)
    first = parts.get("pre_tokenizer") or {}
    first = (first.get("pretokenizers") or [first])[0]
    by_pattern = (first.get("type") == "ByteLevel" and first.get("use_regex") and not first.get("add_prefix_space")) or (
        first.get("type") == "Split" and "Regex" in first.get("pattern", {})
    )
    plain = all(not token["lstrip"] and not token["rstrip"] and not re.search(r"\s", token["content"]) for token in parts["added_tokens"])
    return bool(by_pattern and plain and not parts.get("truncation") and not parts.get("padding"))


class _Words(dict):
    """Value of a space and the word; None where the word alone does not tell it (more white space)."""

    def __init__(self, measure: Callable[[str], bytes], older: dict | None = None):
        super().__init__()
        self.measure, self.parts, self.older, self.size = measure, {}, older or {}, 0

    def renewed(self) -> _Words:
        """No words yet, but these as older ones, each of which moves over when it occurs again."""
        self.parts, self.older = {}, {}
        return _Words(self.measure, self)

    def part(self, text: str) -> bytes:
        if text[0] == " " and _WORD.fullmatch(text):
            return self[text[1:]]
        value = self.parts.get(text)
        if value is None:
            value = self.parts[text] = self.measure(text)
            self.size += ENTRY_BYTES + len(text) + len(value)
        return value

    def cut(self, text: str) -> bytes:
        parts = _INSIDE.split(text)
        return self.measure(text) if len(parts) == 1 else b"".join(map(self.part, parts))

    def __missing__(self, word: str) -> bytes | None:
        value = self.older.pop(word, None)
        if value is None and word and not word[-1].isspace():
            value = self.measure(" " + word) if word.isalpha() else self.cut(" " + word)
        self[word] = value
        self.size += ENTRY_BYTES + len(word) + len(value or b"")
        return value


class TextMeasure:
    """Applies ``measure`` (text to bytes that can be joined) to whole texts, part by part."""

    def __init__(self, measure: Callable[[str], bytes], by_word: bool = True):
        self.measure, self.by_word, self.words = measure, by_word, _Words(measure)

    def __call__(self, text: str) -> bytes:
        if not self.by_word:
            return self.measure(text)
        if self.words.size > WORD_BYTES:
            self.words = self.words.renewed()
        first, *rest = text.split(" ")
        values = [self.words[word] for word in rest]
        if None in values or first[-1:].isspace():
            return b"".join(map(self.words.cut, _BEFORE_SPACE.split(text)))
        return self.words.cut(first) + b"".join(values)


_encoders: dict[tuple[int, str], TextMeasure] = {}
_release: Timer | None = None


def forget_words() -> None:
    """Frees what this worker remembers of earlier tasks."""
    _encoders.clear()
    pa.default_memory_pool().release_unused()


def kept_for_next_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The input of a task that encodes.

    After its end the worker remembers words for the next such task, but not for
    longer than ``KEPT_SECONDS``: Spark gives its workers to other steps, which need the memory.
    """
    global _release
    try:
        yield from batches
    finally:
        if _release:
            _release.cancel()
        _release = Timer(KEPT_SECONDS, forget_words)
        _release.daemon = True
        _release.start()


def id_encoder(config: str) -> TextMeasure:
    """Whole texts to their ids as little-endian unsigned 32-bit integers, kept for the next task of this worker."""

    def measure(encode):
        def ids(text: str) -> bytes:
            found = encode(text)
            return struct.pack(f"<{len(found)}I", *found)

        return ids

    return _kept(config, "ids", measure)


def _encode(tokenizer) -> Callable[[str], list[int]]:
    """The tokenizer's ids of a short text, by its own steps but without the offsets that ``encode`` adds.

    A single word of Latin letters needs no splitting; what normalization and the
    byte alphabet make of each letter is looked up.
    """
    special = re.compile("|".join(re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()) or "(?!)")
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    split, merge = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
    letters = {code: "".join(part for part, _ in split(normalize(chr(code)))) for code in range(256) if _WORD.fullmatch(f"{chr(code)}a")}

    def encode(text: str) -> list[int]:
        if _WORD.fullmatch(text):
            return [token.id for token in merge(text.translate(letters))]
        if special.search(text):
            return tokenizer.encode(text, add_special_tokens=False).ids
        return [token.id for word, _ in split(normalize(text)) for token in merge(word)]

    return encode


def _kept(config: str, kind: str, measure: Callable) -> TextMeasure:
    if _release:
        _release.cancel()
    key = (hash(config), kind)
    if key not in _encoders:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(config)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        by_word = splits_into_words(config)
        encode = _encode(tokenizer) if by_word else lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        _encoders[key] = TextMeasure(measure(encode), by_word)
    return _encoders[key]


def step_encoder(config: str) -> TextMeasure:
    """Whole texts to the change of the token count at each character, as little-endian 16-bit integers.

    The counts of a word's prefixes follow from one another (``PrefixTable``).  Short
    parts of a text are looked up by prefix instead, so words with a common beginning
    share them.
    """

    def measure(encode):
        table = PrefixTable(config, encode) if splits_into_words(config) else None
        counts: dict[str, int] = {"": 0}

        def count(prefix: str) -> int:
            known = counts.get(prefix)
            if known is None:
                known = counts[prefix] = len(encode(prefix))
            return known

        def steps(part: str) -> bytes:
            if len(counts) > REMEMBERED:
                counts.clear()
                counts[""] = 0
            found = table.counts(part) if table and len(part) > SHORT_PART else None
            return np.diff(found or [count(part[:end]) for end in range(len(part) + 1)]).astype("<i2").tobytes()

        return steps

    return _kept(config, "steps", measure)
