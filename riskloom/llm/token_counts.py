"""Exact token counts at every prefix of a text.

Byte-pair encodings have a useful property: the encoding of a prefix ends in exactly one
vocabulary entry that may follow the encoding of what precedes it. Walking a word from left
to right therefore gives the token count of each of its prefixes from the counts of shorter
ones, without encoding any prefix anew. The counts are stored as one signed step per code
point; sums over the steps answer how many tokens a cut text has and where a text must be
cut to fit a budget.

Words repeat, so every Python worker remembers the steps of words it has met, up to a fixed
number of them.
"""

from __future__ import annotations

import functools
import re
from array import array
from itertools import accumulate
from operator import sub

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tokenizer_files import WHITE, load_tokenizer, share_tokenizer, tokenizer_path
from riskloom.sources.readers import read_table

# The split rule of byte-level BPE: contractions, words, numbers and symbols with one leading
# space. White-space runs are handled apart, because their split depends on what follows.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + WHITE + r"\p{L}\p{N}]+")
# White space other than single spaces and line feeds; texts without it can be split on these two.
RUNS = re.compile("[ \n][ \n]|[" + re.sub("[ ]", "", WHITE.replace("\t-\r", "\t\x0b-\r")) + "]")
UNITS = re.compile(f"(?<=[^{WHITE}])(?=[{WHITE}])")
SPACE_RUN = re.compile(f"[{WHITE}]+")
REMEMBERED_UNITS = 400_000


def _byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: printable
    Latin-1 bytes stand for themselves, the others follow from code point 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class PrefixCounter:
    """Token counts of text prefixes under one byte-level BPE tokenizer."""

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        self.model = self.tokenizer.model
        self.vocabulary = frozenset(self.tokenizer.get_vocab(with_added_tokens=False))
        self.special = sorted(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.alphabet = _byte_alphabet()
        self.follows = _Memory(self._may_follow)
        self.pieces = _Memory(self._piece)
        self.words = _Memory(self._unit)
        self.spaced = _Memory(lambda unit: self._unit(" " + unit))

    def _may_follow(self, pair: tuple[str, str]) -> bool:
        """Whether the tokenizer leaves the two entries of a pair apart; the left one may be missing."""
        return tuple(t.value for t in self.model.tokenize("".join(pair))) == (pair if pair[0] else pair[1:])

    def _piece(self, text: str) -> tuple[int, ...]:
        """Token count of each prefix, by code point, of a piece that the split rule keeps whole."""
        if text.isascii() and text.isprintable():
            s, ends = text.replace(" ", self.alphabet[32]), None
        else:
            parts = ["".join([self.alphabet[b] for b in c.encode()]) for c in text]
            s, ends = "".join(parts), accumulate(map(len, parts))
        vocabulary, follows = self.vocabulary, self.follows
        counts, last, start = [0], [""], 0
        for end in range(1, len(s) + 1):
            # Exactly one entry fits. The likeliest ones come first: the latest entry grown by this
            # character, then the character alone, then longer and longer ones.
            token = s[start:end]
            if token not in vocabulary or not follows[last[start], token]:
                start = end - 1
                while (token := s[start:end]) not in vocabulary or not follows[last[start], token]:
                    start -= 1
            counts.append(counts[start] + 1)
            last.append(token)
        if text in ("'re", "'ve", "'ll"):
            counts[2] = 2  # an apostrophe and one letter are no contraction yet
        return tuple(counts[1:] if ends is None else [counts[end] for end in ends])

    def _unit(self, unit: str) -> bytes:
        """Steps of a unit: white space (or none) followed by other characters (or none)."""
        pieces = self.pieces
        counts, base, at = [], 0, 0
        if unit[0] == " " and unit[1:2].strip():
            counts = [1]
        elif run := SPACE_RUN.match(unit):
            white = run.group()
            counts = list(pieces[white])
            # The last character of the run leaves it once a word follows: a space joins the
            # word, another character stands alone.
            base = counts[-2] if len(white) > 1 else 0
            at = len(white) - 1
            if white[-1] != " ":
                base += pieces[white[-1]][-1]
                at += 1
        for text in PIECES.findall(unit, at):
            inner = pieces[text]
            counts += [base + n for n in (inner if len(counts) == at else inner[len(counts) - at:])]
            base += inner[-1]
            at += len(text)
        return array("b", map(sub, counts, [0, *counts])).tobytes()

    def _plain(self, text: str) -> list[bytes]:
        if not text:
            return []
        if RUNS.search(text):
            return [self.words[u] for u in UNITS.split(text)]
        out: list[bytes] = []
        for k, line in enumerate(text.split("\n")):
            if k:
                out.append(self.words["\n"])
            first, *rest = line.split(" ")
            if first:
                out.append(self.words[first])
            out += map(self.spaced.__getitem__, rest)
        return out

    def steps(self, text: str) -> bytes:
        """One signed byte per code point: how much it changes the token count of the prefix it ends."""
        if not any(s in text for s in self.special):
            return b"".join(self._plain(text))
        parts, out = self.split_special.split(text), []
        for before, special in zip(parts[::2], parts[1::2]):
            # Until its last character, a special string is ordinary text that continues what precedes it.
            steps = b"".join(self._plain(before + special[:-1]))
            last = tokens_before(steps, len(before)) + 1 - tokens_before(steps, len(steps))
            out += [steps, last.to_bytes(1, signed=True)]
        return b"".join([*out, *self._plain(parts[-1])])


class _Memory(dict):
    """Results by word. When half of those that may be remembered are new, those not asked for since the last time are forgotten."""

    def __init__(self, make):
        super().__init__()
        self.older: dict = {}
        self.make = make

    def __missing__(self, key: str) -> bytes:
        value = self.older.pop(key, None)
        if value is None:
            value = self.make(key)
        if len(key) <= 64:
            if len(self) >= REMEMBERED_UNITS // 2:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


@functools.lru_cache(maxsize=2)
def _counter(definition: str) -> PrefixCounter:
    return PrefixCounter(definition)


def tokens_before(steps: bytes, position: int) -> int:
    """Tokens of the prefix that ends after ``position`` code points."""
    return int(np.frombuffer(steps, np.int8)[:position].sum(dtype=np.int64))


def longest_fit(steps: bytes, budget: int) -> int:
    """Code points of the longest prefix that has at most ``budget`` tokens."""
    counts = np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int32)
    if len(counts) == 0 or counts[-1] <= budget:
        return len(counts)
    fits = np.flatnonzero(counts <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def prefix_counts(text: Column, spark: SparkSession, path: str, budget: int, keep_steps: bool = True) -> Column:
    """Struct of ``n_tokens``, ``fit_chars`` (longest prefix within ``budget`` tokens, in code
    points) and ``steps`` (the stored prefix counts; null unless ``keep_steps``) of a text column.

    ``path`` is a byte-level BPE definition of the tokenizers library. Counts equal that library's,
    without begin, end or added special tokens; special strings inside a text count as it counts
    them by default. A null text counts as an empty one: 0 tokens.
    """
    definition = share_tokenizer(spark, path)

    @F.pandas_udf("n_tokens long, fit_chars long, steps binary")
    def count(texts: pd.Series) -> pd.DataFrame:
        counter = _counter(definition.value)
        rows = []
        for t in texts:
            steps = counter.steps(t or "")
            rows.append((tokens_before(steps, len(steps)), longest_fit(steps, budget), steps if keep_steps else None))
        return pd.DataFrame(rows, columns=["n_tokens", "fit_chars", "steps"])

    return count(text)


def count_tokens(docs: DataFrame, path: str, limit: int = 1024, keep_steps: bool = False) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit`` tokens),
    fit_chars and, if asked for, the stored prefix counts.

    Null texts are empty texts; repeated rows give repeated results; other columns are ignored.
    """
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          prefix_counts(F.col("text"), docs.sparkSession, path, limit, keep_steps).alias("counts"))
    out = ["doc_id", "n_bytes", F.col("counts.n_tokens").alias("n_tokens"),
           (F.col("counts.n_tokens") > limit).alias("over_limit"), F.col("counts.fit_chars").alias("fit_chars")]
    return counted.select(*out, *([F.col("counts.steps").alias("steps")] if keep_steps else []))


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, which ones exceed a 1,024-token window, where to cut them, and the
    stored prefix counts, from which ``longest_fit`` finds the cut for any other window."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), keep_steps=True)
