import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from reelmood.llm.components import connected_components
from reelmood.llm.popcount_grid import PopcountGrid, find_neighbour_edges
from reelmood.llm.queries import simhash_groups
from reelmood.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import (
    collect_multiset,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)


def plain_fingerprint(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_groups_match_brute_force(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "One",
        "one",
        "É two",
        "é\ttwo",
        "a b c d",
        generate_text(9, 30_000),
    ]
    texts += [
        f"{generate_text(seed % 3, 600)} {generate_text(seed, seed // 8)}"
        for seed in range(150)
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    roots = find_connected_components(fingerprints, edges)
    assert len(set(roots.values())) < len(set(fingerprints.values()))
    assert collect_multiset(simhash_groups(spark, str(tmp_path))) == Counter(
        (i, f"{fingerprints[i]:016x}", roots[i]) for i in fingerprints
    )


@pytest.mark.parametrize(
    ("radius", "segment_bits"), [(0, 2), (1, 2), (2, 2), (2, 16), (3, 8)]
)
def test_grid_preserves_connectivity_with_skewed_cells(spark, radius, segment_bits):
    rng = random.Random(radius)
    values = [0, 2**64 - 1, rng.getrandbits(64)]
    for _ in range(300):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    # These values all set one bit in each of the same bit pairs, so they map to the same grid point.
    values += [
        sum(rng.choice([1, 2]) << 2 * pair for pair in range(10)) for _ in range(150)
    ]
    signed_values = np.unique(np.array(values, np.uint64).view(np.int64)).tolist()
    fingerprints = table(spark, "fingerprint long", zip(signed_values))
    edges = find_neighbour_edges(
        fingerprints, PopcountGrid(radius, segment_bits), block_size=32
    )
    expected_edges = (
        pair
        for pair in combinations(signed_values, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= radius
    )
    assert find_connected_components(
        signed_values, edges.collect()
    ) == find_connected_components(signed_values, expected_edges)


def test_long_chain_forms_single_component(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in pairwise(chain)] + [(901, 900)]
    roots = connected_components(table(spark, "node long, root long", edges))
    assert sorted(map(tuple, roots.collect())) == [
        *((node, 0) for node in range(1, 200)),
        (901, 900),
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [(5, "a b c"), (5, "a b c"), (6, "A b c"), (None, "a b  c")]
    rows += [(None, "d e f"), (5, "g h i"), (8, None), (9, "")]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_multiset(deduplicated.select("doc_id", "text")) == Counter(
        [(5, "a b c"), (None, "d e f"), (5, "g h i"), (8, None)]
    )
    assert collect_multiset(
        find_near_duplicate_groups(docs).select("component_id")
    ) == {(5,): 5, (None,): 1, (8,): 2}


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
