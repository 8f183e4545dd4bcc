import zlib
from array import array
from collections import defaultdict

import pytest

from riskloom.llm.packing import OpenSequences, fill_sequences, pack_documents, pack_pieces, tokenise_pieces
from riskloom.llm.tokenizer_files import tokenizer_path
from tests.llm.rows import documents, no_documents
from tokenizers import Tokenizer

PATH = tokenizer_path("word_bpe_49k.json")


def _expected(docs, capacity):
    tokenizer, out = Tokenizer.from_file(PATH), []
    for r in docs.collect():
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [1]
        out += [(r["doc_id"], k, at, ids[at: at + capacity]) for k, at in enumerate(range(0, len(ids), capacity))]
    return out


@pytest.mark.parametrize("capacity", [16, 4096])
def test_pieces_and_places(spark, tmp_path, capacity):
    docs = documents(spark)
    got = pack_documents(docs, PATH, str(tmp_path / "out"), capacity).collect()
    want = sorted((d, k, at, len(i), zlib.crc32(array("I", i).tobytes())) for d, k, at, i in _expected(docs, capacity))
    assert sorted((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got) == want
    filled = defaultdict(list)
    for r in got:
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity


def test_sequences_hold_the_documents_ids(spark):
    pieces = tokenise_pieces(documents(spark), PATH, 64, keep_ids=True)
    packed = pack_pieces(pieces, 64).cache()
    texts = {r["sequence_id"]: bytes(r["ids"]) for r in fill_sequences(packed).collect()}
    for r in packed.collect():
        assert texts[r["sequence_id"]][4 * r["offset"]: 4 * (r["offset"] + r["length"])] == bytes(r["ids"])


def test_best_fit_and_closing():
    open_ = OpenSequences(10, most_open=2)
    assert [open_.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [open_.place(n) for n in (6, 8, 9)] == [(2, 0), (3, 0), (4, 0)]  # the fuller of 2 and 3 closes
    assert open_.place(4) == (2, 6)


def test_few_sequences_are_wasted():
    open_, lengths = OpenSequences(4096, 1024), [1 + (k * 7919) % 1500 for k in range(20000)]
    for n in lengths:
        open_.place(n)
    assert open_.n_made <= 1.01 * sum(lengths) / 4096 + 1


def test_empty_table_and_too_long_piece(spark, tmp_path):
    assert pack_documents(no_documents(spark), PATH, str(tmp_path / "out")).collect() == []
    with pytest.raises(Exception, match="longer than 4 tokens"):
        pack_pieces(spark.createDataFrame([(5,)], "length long"), 4).collect()
