"""Token counts of all prefixes of a text by dynamic programming over its symbols.

Byte-pair encoding has a local rule: a row of tokens is the encoding of its text
exactly if each two neighbours are the encoding of theirs.  So the last token of a
prefix is the one that ends there and fits the last token of the shorter prefix
before it, and the count is one more than that prefix has.  Each prefix is decided
from the table so far, without encoding it again.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable

#: Where the split into words may still change, up to so many characters are encoded again: a word's beginning and the word before.
NEAR = 32
#: Pairs of tokens that are remembered.
REMEMBERED = 1_000_000


class _Word:
    """The table of one word: last token and number of tokens of every prefix that was reached."""

    def __init__(self, table: PrefixTable, symbols: str):
        self.table, self.symbols, self.last, self.counts = table, symbols, [""], [0]

    def count(self, end: int) -> int:
        """Tokens if the word ends after ``end`` symbols."""
        self._reach(end - 1)
        return self._last_token(self.symbols, end, 0, True)[1]

    def count_instead(self, done: int, symbols: str) -> int:
        """Tokens if ``symbols`` end the word after its first ``done`` ones."""
        self._reach(done)
        skipped = max(0, done - self.table.longest)
        text = self.symbols[skipped:done] + symbols
        for end in range(done + 1, skipped + len(text)):
            self._append(self._last_token(text, end, skipped, False))
        count = self._last_token(text, skipped + len(text), skipped, True)[1]
        del self.last[done + 1 :], self.counts[done + 1 :]
        return count

    def _reach(self, end: int) -> None:
        while len(self.last) <= end:
            self._append(self._last_token(self.symbols, len(self.last), 0, False))

    def _append(self, found: tuple[str, int]) -> None:
        self.last.append(found[0])
        self.counts.append(found[1])

    def _last_token(self, text: str, end: int, skipped: int, closed: bool) -> tuple[str, int]:
        """The token that ends after ``end`` symbols, ``skipped`` of which are not in ``text``, and the count with it."""
        table, at = self.table, end - skipped
        for length in table.lengths[closed][text[at - 1]]:
            if length <= at:
                token = text[at - length : at]
                if token in table.tokens[closed] and table.fits(self.last[end - length], token, closed):
                    return token, self.counts[end - length] + 1
        raise ValueError("the vocabulary lacks a symbol")


class PrefixTable:
    """Counts for texts that a tokenizer file splits into words and encodes by byte pairs."""

    def __init__(self, config: str, encode: Callable[[str], list[int]]):
        from tokenizers import Tokenizer

        parts = json.loads(config)
        self.encode, tokenizer = encode, Tokenizer.from_str(config)
        self.normalize = tokenizer.normalizer and tokenizer.normalizer.normalize_str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.added = re.compile("|".join(re.escape(token["content"]) for token in parts["added_tokens"]) or "(?!)")
        self.suffix = parts["model"].get("end_of_word_suffix") or ""
        # A word that goes on has no mark at its end.
        parts["model"]["end_of_word_suffix"] = None
        self._models = (Tokenizer.from_str(json.dumps(parts)).model, tokenizer.model)
        self._known: dict[tuple[str, str, bool], bool] = {}
        self._short: dict[str, int] = {}
        vocabulary = [token for token in parts["model"]["vocab"] if token != self.suffix]
        closing = {token.removesuffix(self.suffix) for token in vocabulary if token.endswith(self.suffix)}
        self.tokens = ({token for token in vocabulary if not self.suffix or not token.endswith(self.suffix)}, closing)
        self.longest = max(map(len, vocabulary))
        self.lengths = []
        for tokens in self.tokens:
            lengths: dict[str, set[int]] = defaultdict(set)
            for token in tokens:
                lengths[token[-1]].add(len(token))
            self.lengths.append(defaultdict(tuple, {symbol: tuple(sorted(found)) for symbol, found in lengths.items()}))

    def fits(self, before: str, token: str, closed: bool) -> bool:
        """Whether ``token`` is the last one of its text behind ``before``; ``closed`` if the word ends there."""
        key = (before, token, closed)
        if key not in self._known:
            if len(self._known) > REMEMBERED:
                self._known.clear()
            wanted = [before, token + self.suffix * closed]
            self._known[key] = [found.value for found in self._models[closed].tokenize(before + token)] == wanted[not before :]
        return self._known[key]

    def _encoded(self, text: str) -> int:
        """Tokens of a short text."""
        if text not in self._short:
            if len(self._short) > REMEMBERED:
                self._short.clear()
            self._short[text] = len(self.encode(text))
        return self._short[text]

    def _blanks(self, pair: str) -> bool:
        """Whether normalizing makes one character of these two, which are white space then."""
        if not self.normalize or not pair.isspace():
            return False
        return all(self.normalize(2 * character) == self.normalize(character) for character in pair)

    def _clusters(self, text: str) -> list[str]:
        """Characters, together with the one before if normalizing may join them."""
        if not self.normalize:
            return list(text)

        def joined(k: int) -> bool:
            return bool(unicodedata.combining(text[k])) or "\u1160" <= text[k] <= "\u11ff" or self._blanks(text[k - 1 : k + 1])

        begins = [k for k in range(len(text)) if not k or not joined(k)]
        return [text[a:b] for a, b in zip(begins, [*begins[1:], len(text)])]

    def counts(self, text: str) -> list[int] | None:
        """Tokens of every prefix of ``text``, the empty one first; None if its characters can't be normalized one after the other.

        An added token is one token once it is complete, and text like any other before.
        """
        found, begin, earlier = [], 0, 0
        for token in self.added.finditer(text):
            plain = self._plain_counts(text[begin : token.end() - 1])
            if plain is None:
                return None
            found += [earlier + count for count in plain]
            earlier += plain[token.start() - begin] + 1
            begin = token.end()
        rest = self._plain_counts(text[begin:])
        return None if rest is None else found + [earlier + count for count in rest]

    def _plain_counts(self, text: str) -> list[int] | None:
        normalize = self.normalize or str
        clusters = self._clusters(text)
        parts = list(map(normalize, clusters))
        whole = "".join(parts)
        words = [(symbols, start, end) for symbols, (start, end) in self.split(whole)]
        if whole != normalize(text) or any(len(symbols) != len(whole[start:end].encode()) for symbols, start, end in words):
            return None
        found, before, number, at = [0], [0], -1, 0
        # ``done`` symbols of the current word belong to earlier clusters.
        word, start, stop, done = _Word(self, ""), 0, 0, 0
        for cluster, part in zip(clusters, parts):
            for size in range(1, len(cluster) + 1):
                if size > 1 and self._blanks(cluster[size - 2 : size]):
                    found.append(found[-1])
                    continue
                tail = part if size == len(cluster) else normalize(cluster[:size])
                end = at + len(tail)
                while number + 1 < len(words) and words[number + 1][1] < end:
                    before.append(before[-1] + (word.count(len(word.symbols)) if word.symbols else 0))
                    number += 1
                    symbols, start, stop = words[number]
                    word, done = _Word(self, symbols), 0
                first = number - 1 if number > 0 and end - words[number - 1][1] <= NEAR else number
                begin = words[first][1] if number >= 0 else 0
                own = tail[max(0, start - at) :]
                if end - begin <= NEAR:
                    found.append(before[first + 1] + self._encoded((whole[begin:at] + tail)[max(0, begin - at) :]))
                elif end > stop:
                    found.append(before[-1] + word.count(len(word.symbols)))
                elif size == len(cluster):
                    found.append(before[-1] + word.count(done + len(own.encode())))
                else:
                    found.append(before[-1] + word.count_instead(done, "".join(symbols for symbols, _ in self.split(own))))
            done += len(part[max(0, start - at) :].encode())
            at += len(part)
        return found
