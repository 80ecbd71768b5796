import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlake.llm.common import read_table
from ledgerlake.llm.sequence_packing import load_tokenizer, pack_documents, plan_sequences

WINDOW = 1024


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check(rows, docs, path):
    """Every token lies in exactly one piece, and every sequence is gapless and full at most."""
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = {}, {}
    for r in rows:
        assert zlib.crc32(bytes(r.ids)) == r.ids_crc32 and len(r.ids) == 4 * r.length
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for doc_id, text in docs:
        found = sorted(pieces[doc_id], key=lambda r: r.start)
        got = np.frombuffer(b"".join(bytes(r.ids) for r in found), "<u4").tolist()
        assert got == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert {r.doc_tokens for r in found} == {len(got)}
    for found in sequences.values():
        at = 0
        for r in sorted(found, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= WINDOW


def test_very_long_runs_of_one_kind(spark, path):
    docs = [(i, run + " end") for i, run in enumerate(["\n" * 1_000_000, " " * 1_000_000, " \t\n" * 200_000, "!?" * 500_000])]
    check(pack_documents(spark.createDataFrame(docs, "doc_id long, text string"), path).collect(), docs, path)


def test_documents_survive_packing(spark, odd, path):
    docs = read_table(spark, odd, "documents")
    extra = spark.createDataFrame(
        [(-1, "<|endoftext|> it's  a\n\n test\t 中文 ½²", 5), (-2, "many words " * 30000, 5), (-3, "", 5)],
        "doc_id long, text string, length int")
    docs = docs.select("doc_id", "text").unionByName(extra.select("doc_id", "text"))
    check(pack_documents(docs, path).collect(), docs.collect(), path)
    assert pack_documents(extra, path).count() == extra.count() + 60000 // WINDOW
    assert pack_documents(docs.limit(0), path).count() == 0


def test_repeated_rows_are_packed_each(spark, path):
    docs = spark.createDataFrame([(1, "same"), (1, "same"), (None, None)], "doc_id long, text string")
    rows = pack_documents(docs, path).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == 3


def test_tokenizer_equals_the_original(path):
    ours, theirs = load_tokenizer(path), Tokenizer.from_file(path)
    for text in ("we'll see  \n  x\r\n", "　a b\x1c c", "naïve ÀÉ 123abc__", "!!!...\n\n\n", "🙂 x"):
        assert ours.encode(text, allowed_special="all") == theirs.encode(text, add_special_tokens=False).ids


def test_plan_uses_every_piece_once_and_pads_little():
    rng = np.random.default_rng(1)
    for n in (0, 1, 50, 20000):
        histogram = np.bincount((rng.beta(1.2, 1.8, n) * 1022).astype(int) + 1, minlength=WINDOW)[:WINDOW]
        made, padding, total = np.zeros(WINDOW, int), 0, 0
        for lengths, times in plan_sequences(histogram, WINDOW):
            assert sum(lengths) <= WINDOW
            np.add.at(made, list(lengths), times)
            padding += (WINDOW - sum(lengths)) * times
            total += WINDOW * times
        assert (made == histogram).all()
        assert n < 20000 or padding < 0.002 * total
