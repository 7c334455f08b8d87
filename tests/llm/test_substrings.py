import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmood.llm.recompression import find_window_anchors
from reelmood.llm.substrings import remove_repeated_passages
from tests.llm.support import documents, generate_text, with_conflicting_columns, words

TOKEN_HASHES = np.random.default_rng(0).integers(0, 2**64, 5000, np.uint64)


def brute_force(rows: list[tuple], window: int) -> Counter:
    tokenized = [(doc_id, words(text)) for doc_id, text in rows]
    window_counts = Counter(
        tuple(tokens[i : i + window])
        for _, tokens in tokenized
        for i in range(len(tokens) - window + 1)
    )
    result = Counter()
    for doc_id, tokens in tokenized:
        starts = [
            i
            for i in range(len(tokens) - window + 1)
            if window_counts[tuple(tokens[i : i + window])] > 1
        ]
        removed_positions = frozenset(
            pos for start in starts for pos in range(start, start + window)
        )
        result[
            doc_id,
            len(tokens),
            len(removed_positions),
            removed_positions,
            " ".join(
                token
                for pos, token in enumerate(tokens)
                if pos not in removed_positions
            ),
        ] += 1
    return result


def removed(spark, rows: list[tuple], window: int) -> Counter:
    result = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows)), window
    ).collect()
    return Counter(
        (
            *row[:3],
            frozenset(pos for span in row.removed for pos in range(*span)),
            row.text,
        )
        for row in result
    )


@settings(deadline=None, max_examples=150)
@given(
    blocks=st.lists(
        st.tuples(
            st.lists(st.integers(0, 3), min_size=1, max_size=40), st.integers(1, 9)
        ),
        min_size=1,
    ),
    window=st.integers(1, 40),
)
def test_equal_windows_have_equal_anchors(blocks, window):
    body = [token for block, repeats in blocks for token in block * repeats] + list(
        range(window)
    )
    tokens = body + [4] + body + body[1:]
    anchor_hashes, starts = find_window_anchors(TOKEN_HASHES[tokens], window)
    anchor_by_window = {}
    for i, anchor in enumerate(
        zip(anchor_hashes, starts - np.arange(len(starts)), strict=True)
    ):
        assert 0 <= anchor[1] < window
        assert (
            anchor_by_window.setdefault(tuple(tokens[i : i + window]), anchor) == anchor
        )


def test_anchors_are_sparse():
    _, starts = find_window_anchors(TOKEN_HASHES, 35)
    assert len(set(starts)) < len(TOKEN_HASHES) / 7


@pytest.mark.parametrize("window", [1, 6, 35])
def test_matches_brute_force(spark, window):
    rng = random.Random(window)
    shared_tokens = generate_text(0, 300).split()
    rows = [(i, " ".join(rng.choices("ab", k=60))) for i in range(20)]
    for i in range(20, 120):
        start = rng.randrange(200)
        length = rng.choice([5, 34, 35, 36, 70])
        prefix = generate_text(i, rng.randrange(50))
        suffix = generate_text(i + 500, rng.randrange(50))
        rows.append(
            (
                i,
                f"{prefix}\t{' '.join(shared_tokens[start : start + length])}\r\n{suffix}",
            )
        )
    for length in (34, 35, 36):
        passage = generate_text(1000 + length, length)
        rows += [(1000 + length, f"x {passage} y"), (2000 + length, f"p {passage} q")]
    assert removed(spark, rows, window) == brute_force(rows, window)


def test_edge_case_rows(spark):
    long_text = generate_text(1, 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a " * 35),
        (5, "b " * 36),
        (6, "c\u00a0d e " * 40),
        (7, long_text),
    ]
    rows += [
        (8, " ".join(long_text.split()[65_500:65_600])),
        (9, generate_text(2, 50)),
        (9, generate_text(2, 50)),
        (9, generate_text(3, 50)),
    ]
    rows += [
        (None, generate_text(4, 80)),
        (None, generate_text(4, 40)),
        (None, generate_text(5, 80)),
        (10, "too short"),
        (11, "too short"),
    ]
    assert removed(spark, rows, 35) == brute_force(rows, 35)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_table_or_null_text(spark, rows):
    assert removed(spark, rows, 35) == brute_force(rows, 35)
