"""Packing: token ids against the tokenizer itself, and an exact round trip."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedflow.llm.blocks import text_blocks
from feedflow.llm.packing import Encoder, pack_documents, pack_histogram
from feedflow.llm.queries import TOKENIZER_FILE

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
ENCODER = Encoder(PATH)
SIGNS = [*" \n\t'stmdrevlXé漢1٣²!- 　\r", "'re", "'ll", "<|endoftext|>", "🙂"]


def ids_of(text):
    return [*ENCODER.tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=20), st.lists(st.sampled_from(SIGNS)).map("".join)), min_size=1, max_size=5))
def test_ids_are_the_tokenizers(texts):
    for block in text_blocks(pa.array(texts, pa.string())):
        ids, starts = ENCODER.encode(block)
        assert [x.tolist() for x in np.split(ids, starts[1:-1])] == [ids_of(text) for text in texts]


@pytest.mark.parametrize("scale", [1, 500])
def test_histogram_is_packed_exactly_and_tightly(scale):
    rng = np.random.default_rng(1)
    histogram = np.bincount(np.minimum(rng.lognormal(5.5, 1, 4000).astype(int) + 1, 1024), minlength=1025) * scale
    chosen = pack_histogram(histogram)
    assert all(counts @ np.arange(1025) <= 1024 for _, counts in chosen)
    assert (sum(times * counts for times, counts in chosen) == histogram).all()
    assert sum(times for times, _ in chosen) <= 1.01 * (histogram @ np.arange(1025)) / 1024 + 1


def test_pieces_rebuild_the_documents(spark):
    rng = random.Random(8)
    docs = [(i, " ".join(rng.choices(["the", "of", "thisher", "x"], k=rng.randrange(900))), "a") for i in range(150)]
    docs += [(200, None, "a"), (201, "", "b"), (202, "word " * 30_000, "b"), (None, "no id", None), (202, "word " * 1022, "b")]
    docs += [(203, "word " * 1022 + "word", "c"), *docs[:2]]
    table = spark.createDataFrame(docs, "doc_id long, text string, offset string").repartition(5)
    rows = pack_documents(table, PATH).collect()
    places, pieces = defaultdict(list), defaultdict(list)
    for row in rows:
        places[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id].append((row.piece, row.start, row.length, row.ids_crc32))
    for taken in places.values():
        taken.sort()
        assert [at for at, _ in taken] == [sum(n for _, n in taken[:i]) for i in range(len(taken))]
        assert sum(n for _, n in taken) <= 1024
    expected = defaultdict(list)
    for doc_id, text, _ in docs:
        ids = ids_of(text)
        cuts = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)] if len(ids) > 1024 else [0, len(ids)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            expected[doc_id].append((piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())))
    assert {k: sorted(v) for k, v in pieces.items()} == {k: sorted(v) for k, v in expected.items()}
    assert pack_documents(table.limit(0), PATH).count() == 0
