"""Packing of tokenised documents into sequences of fixed length.

Documents are cut into pieces no longer than a sequence, and the pieces are packed by
bounded-space online best fit: each task keeps a fixed number of open sequences in a bitset
keyed by their free space, puts a piece where it leaves the least space, and closes the
fullest open sequence when a new one is needed. Only lengths and ids of pieces travel; a
task's memory holds its open sequences and no more.
"""

from __future__ import annotations

import functools
import zlib
from array import array
from collections.abc import Iterator
from string import ascii_letters

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tokenizer_files import SEPARATORS, load_tokenizer, share_tokenizer, tokenizer_path
from riskloom.session import work_dir
from riskloom.sources.readers import read_table

REMEMBERED_WORDS = 600_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
TOKENS_PER_TASK = 100_000_000


class WordIds(dict):
    """Token ids (little-endian unsigned 32-bit) by word, for tokenizers that drop white space.

    Such a tokenizer encodes every word apart, so a text's ids are those of its words in order.
    Words met before are looked up. When half of the words that may be remembered are new, those not met since the
    last time are forgotten.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.tokenizer = load_tokenizer(definition)
        normal = self.tokenizer.normalizer.normalize_str(ascii_letters) if self.tokenizer.normalizer else ascii_letters
        pieces = [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
        #: Words of ASCII letters are only lower-cased and never split, so the model can take them directly.
        self.letters_stay_whole = pieces == [ascii_letters.lower()]

    def encode(self, text: str) -> bytes:
        if self.letters_stay_whole and text.isascii() and text.isalpha():
            return array("I", [t.id for t in self.tokenizer.model.tokenize(text.lower())]).tobytes()
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.older.pop(word, None) or self.encode(word)
        if len(word) <= 64:
            if len(self) >= REMEMBERED_WORDS // 2:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def text_ids(self, text: str) -> bytes:
        if SEPARATORS.search(text):  # white space to str.split, but not to the tokenizer
            return self.encode(text)
        return b"".join(map(self.__getitem__, text.split()))


@functools.lru_cache(maxsize=2)
def _word_ids(definition: str) -> WordIds:
    return WordIds(definition)


def tokenise_pieces(docs: DataFrame, path: str, capacity: int = 4096, end_id: int = 1,
                    keep_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: doc_id, piece (from 0), start (ids of the document
    before it), length, ids_crc32 and, if asked for, the ids themselves (binary, 32-bit little-endian).

    ``path`` names a tokenizer that drops white space. Every document ends with ``end_id``; only
    longer ones are cut. A null text is an empty one and gives a piece of just ``end_id``; repeated
    rows are tokenised as often as they occur; other columns are ignored.
    """
    definition = share_tokenizer(docs.sparkSession, path)
    end, size = array("I", [end_id]).tobytes(), 4 * capacity
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.binary()] * keep_ids
    schema = pa.schema(list(zip(names, types)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(definition.value)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.text_ids(text.as_py() or "") + end
                for k, at in enumerate(range(0, len(ids), size)):
                    part = ids[at: at + size]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part), part)[: len(names)])
            columns = zip(*rows) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, PIECE_SCHEMA + ", ids binary" * keep_ids)


class OpenSequences:
    """A fixed number of open sequences, found by free space through a bitset."""

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.by_space: dict[int, list[int]] = {}
        self.spaces = 0  # bit s is set while an open sequence has s places free
        self.n_open = self.n_made = 0

    def _take(self, space: int) -> int:
        at = self.by_space[space]
        sequence = at.pop()
        if not at:
            del self.by_space[space]
            self.spaces ^= 1 << space
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of ``length`` tokens."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.n_open >= self.most_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)  # the fullest closes
            space, sequence = self.capacity, self.n_made
            self.n_made += 1
        left = space - length
        if left:
            self.by_space.setdefault(left, []).append(sequence)
            self.spaces |= 1 << left
            self.n_open += 1
        return sequence, self.capacity - space


def pack_pieces(pieces: DataFrame, capacity: int = 4096, most_open: int = 1024, tasks: int = 1) -> DataFrame:
    """Adds sequence_id and offset (gapless from 0 in each sequence) to rows with a ``length``.

    Pieces are dealt evenly over ``tasks`` tasks, each with its own ``most_open`` open sequences. A task
    meets its pieces in an order that depends on their values alone, so a repeated task packs alike.
    An empty input gives an empty result; a length above ``capacity`` raises.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        sequences = OpenSequences(capacity, most_open)
        for batch in batches:
            if len(batch) and batch["length"].max() > capacity:
                raise ValueError(f"a piece is longer than {capacity} tokens")
            placed = [sequences.place(n) for n in batch["length"].tolist()]
            yield batch.assign(sequence_id=[(task << 40) + s for s, _ in placed], offset=[o for _, o in placed])

    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes) + ", sequence_id long, offset long"
    dealt = pieces.repartition(tasks).sortWithinPartitions(F.xxhash64(*pieces.columns))
    return dealt.mapInPandas(pack, schema)


def pack_documents(docs: DataFrame, path: str, out_dir: str, capacity: int = 4096, end_id: int = 1,
                   most_open: int = 1024) -> DataFrame:
    """Tokenises documents, writes their pieces under ``out_dir`` (a new folder) and packs them."""
    tokenise_pieces(docs, path, capacity, end_id).write.parquet(f"{out_dir}/pieces")
    pieces = docs.sparkSession.read.parquet(f"{out_dir}/pieces")
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    return pack_pieces(pieces, capacity, most_open, 1 + tokens // TOKENS_PER_TASK)


def fill_sequences(packed: DataFrame) -> DataFrame:
    """Joins the ids of packed pieces (tokenised with ``keep_ids``) into one row per sequence."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts")).select(
        "sequence_id", "length", F.aggregate("parts", F.lit(b""), lambda ids, p: F.concat(ids, p.ids)).alias("ids"))


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 4,096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"),
                          work_dir(spark, "packing"))
