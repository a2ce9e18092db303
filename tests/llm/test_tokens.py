"""Token counts and packing against the tokenizer libraries."""

import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from saleskiln.llm.packing import cut_texts, pack, plan_bins
from saleskiln.llm.token_counts import count_tokens
from tests.llm.helpers import docs_of, with_clashes

FOLDER = os.environ["TOKENIZER_DIR"]
PARTS = [" ", "  ", "     ", "\n", "\t", "\xa0", "　", "\x1c", "é", "a", "aaaa", "the", " tion", "12", "!", "'s", "<s>",
         "</s>", "<|endoftext|>", "▁", "漢", "🙂", "ö", "==", "<0x0A>"]


def odd_texts():
    pick = random.Random(4)
    return ["".join(pick.choices(PARTS, k=pick.randint(0, 30))) for _ in range(1500)] + [None, "", " ", "x" * 5000, "ab " * 3000]


def test_counts_equal_the_library(spark):
    import sentencepiece

    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = odd_texts()
    docs = with_clashes(docs_of(spark, [*enumerate(texts), (None, "a"), (0, texts[0])]), "n_tokens")
    want = Counter((i, len((t or "").encode()), len(library.encode(t or "")), len(library.encode(t or "")) > 100)
                   for i, t in [*enumerate(texts), (None, "a"), (0, texts[0])])
    assert Counter(tuple(r) for r in count_tokens(docs, path, limit=100).collect()) == want
    assert count_tokens(docs.limit(0), path).count() == 0


def test_packed_ids_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = odd_texts()
    packed = pack(with_clashes(docs_of(spark, enumerate(texts)), "length", "rank"), path, with_ids=True).toPandas()
    for doc, pieces in packed.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist()
        assert ids == [*library.encode(texts[doc] or "", add_special_tokens=False).ids, 2]
        assert (pieces["length"].iloc[1:] == 1024).all()
        assert pieces["start"].tolist() == [0, *pieces["length"].cumsum().tolist()[:-1]]
        assert [zlib.crc32(i) for i in pieces["ids"]] == pieces["ids_crc32"].tolist()
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum().tolist()[:-1]]
        assert sequence["length"].sum() <= 1024
    assert packed["doc_id"].nunique() == len(texts)
    assert packed["sequence_id"].nunique() <= 1.05 * packed["length"].sum() / 1024 + 1
    assert pack(docs_of(spark, [(1, "a")]).limit(0), path).count() == 0


def test_long_batches_take_little_memory():
    pick = random.Random(3)
    texts = [" ".join(f"{pick.randrange(10**5):x}" for _ in range(2000)) for _ in range(400)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    tracemalloc.start()
    try:
        cut = cut_texts(iter([batch]), os.path.join(FOLDER, "byte_bpe_50k.json"), 1024, 2, with_ids=True)
        assert len({doc for part in cut for doc in part["doc_id"].to_pylist()}) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 50_000_000
    finally:
        tracemalloc.stop()


def test_bins_hold_every_piece_once():
    counts = dict(zip(*np.unique(np.random.default_rng(2).integers(1, 65, 3000), return_counts=True), strict=True))
    counts = {int(k): int(v) for k, v in counts.items()}
    filled, placed = Counter(), Counter()
    for slot in plan_bins(counts, 64):
        placed[slot.length] += slot.bins
        for k in range(slot.bins):
            filled[slot.first_sequence + k] += slot.length
    assert placed == counts and max(filled.values()) <= 64
    assert len(filled) <= 1.01 * sum(k * v for k, v in counts.items()) / 64 + 1
    # the smallest piece gives way to two that fill its gap: 6+3 leaves 1, 6+2+2 leaves none
    assert max(s.first_sequence + s.bins for s in plan_bins({6: 1, 3: 1, 2: 2}, 10)) == 2
    assert plan_bins({}, 10) == []
