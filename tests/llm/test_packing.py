import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelmood.llm import tokenizing
from reelmood.llm.cutting_stock import solve_cutting_stock
from reelmood.llm.packing import Packer
from reelmood.llm.queries import TOKENIZER, packed_pieces
from reelmood.llm.tokenizing import get_tokenizer_path
from tests.llm.support import documents, generate_text, table, with_conflicting_columns

SPECIAL_CHARACTERS = "It's İ ΟΔΟΣ e\u0301 \u0301x\u00a0y\x1cz 🙂 12.5 <|endoftext|>"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    SPECIAL_CHARACTERS,
    "x" * 5000,
    generate_text(0, 20_000),
]


def encode_texts(tokenizer_name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@pytest.mark.parametrize(
    ("items", "capacity"), [(7, 16), (300, 512), (100_000, 512), (10**11, 128)]
)
def test_cutting_stock_meets_demand_with_low_waste(items, capacity):
    widths = np.arange(capacity + 1)
    weights = widths * np.exp(-widths * 8 / capacity)
    demand = np.random.default_rng(0).multinomial(items, weights / weights.sum())
    plan = solve_cutting_stock(demand)
    assert all(sum(pattern) <= capacity for pattern in plan)
    assert (
        sum(
            np.bincount(pattern, minlength=capacity + 1) * count
            for pattern, count in plan.items()
        )
        == demand
    ).all()
    assert plan.total() <= 1.003 * (demand @ widths) / capacity + 2


def test_cutting_stock_outperforms_first_fit_decreasing():
    # First-fit decreasing needs 11,000 bins for this input.
    demand = np.bincount([51, 27, 26, 23, 23], minlength=101) * 6000
    assert solve_cutting_stock(demand) == {(51, 26, 23): 6000, (27, 27, 23, 23): 3000}


@pytest.mark.parametrize(
    ("widths", "bins"), [(range(1, 513), 256_500), (range(129, 256), 49_500)]
)
def test_cutting_stock_handles_uniform_demand(widths, bins):
    # The first case is maximally degenerate. In the second, greedily filling one bin at a time needs 53,000 bins.
    assert (
        solve_cutting_stock(np.bincount(widths, minlength=513) * 1000).total() <= bins
    )


def test_chunks_cover_documents_and_pack_contiguously(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 7 * seed) for seed in range(150))]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    chunks = packed_pieces(spark, str(tmp_path)).collect()
    encoded_docs = encode_texts(TOKENIZER, texts)
    doc_lengths, seq_lengths = Counter(), Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = encoded_docs[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            doc_lengths[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(
                token_ids[chunk.start : chunk.start + chunk.length], "<u4"
            ).tobytes()
        )
        doc_lengths[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == seq_lengths[chunk.sequence_id]
        seq_lengths[chunk.sequence_id] += chunk.length
    assert doc_lengths == dict(enumerate(map(len, encoded_docs)))
    assert sorted(seq_lengths) == list(range(len(seq_lengths)))
    assert (
        max(seq_lengths.values()) <= 4096
        and len(seq_lengths) <= seq_lengths.total() / 4096 + 2
    )


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_packing_round_trips_document_tokens(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 50)
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), *[(9, "the same row")] * 200]
    docs = with_conflicting_columns(documents(spark, rows))
    sequences = Packer(capacity=100, pad_id=7).pack(docs, get_tokenizer_path(name), 2)
    actual = defaultdict(Counter)
    for row in sequences.collect():
        input_ids = iter(row.input_ids)
        for doc_id, start, length in zip(
            row.doc_ids, row.starts, row.lengths, strict=True
        ):
            actual[doc_id].update(zip(range(start, start + length), input_ids))
        assert list(input_ids) == (
            [] if row.n_tokens.bit_count() == 1 else [7] * (100 - row.n_tokens)
        )
    expected = defaultdict(Counter)
    for (doc_id, _), token_ids in zip(
        rows, encode_texts(name, [text for _, text in rows])
    ):
        expected[doc_id].update(enumerate(token_ids))
    assert actual == expected


@pytest.mark.parametrize("length", [0, 12])
def test_word_cache_preserves_token_ids(spark, monkeypatch, length):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 200)
    monkeypatch.setattr(tokenizing, "PORTION_BYTES", 500)
    rng = np.random.default_rng(0)
    alphabet = [
        *" \t\n\x0b\x0c\r\x00\x1f\x85\xa0\u2028\u0301\u1100\u1161aesAΣİ'1.漢🙂",
        "<|endoftext|>",
    ]
    texts = [
        "".join(alphabet[i] for i in rng.integers(len(alphabet), size=length))
        for _ in range(600)
    ]
    chunks = tokenizing.tokenize_and_chunk(
        documents(spark, enumerate(texts)), get_tokenizer_path(TOKENIZER), 2, 4096
    )
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in sorted(chunks.collect())
    ] == encode_texts(TOKENIZER, texts)


def test_place_preserves_extra_columns_and_rejects_oversized_chunks(spark):
    chunks = with_conflicting_columns(
        table(spark, "doc_id long, start long, length long", [(1, 0, 5), (1, 0, 5)])
    )
    placed = Packer(10).place(chunks).select("sequence_id", "offset", "piece")
    assert sorted(placed.collect()) == [(0, 0, "piece"), (0, 5, "piece")]
    with pytest.raises(ValueError):
        Packer(4).place(chunks)


def test_empty_table(spark):
    assert (
        Packer().pack(documents(spark, []), get_tokenizer_path(TOKENIZER), 2).isEmpty()
    )
