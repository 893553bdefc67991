import random
from itertools import combinations

import pytest
import xxhash

from tastetrail.llm.queries import near_duplicates
from tastetrail.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tastetrail.llm.tables import SCHEMAS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_doc,
    documents,
    tokenize_lowercase,
    generate_text,
    with_clashing_columns,
)
from tests.support import rows, table, write_parquet


def fingerprint(text: str | None) -> int:
    tokens = tokenize_lowercase(text)
    shingles = (
        [tokens[k : k + 3] for k in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    fixed_bits = 0
    for _ in range(3):
        masks = covering_masks(radius, fixed_bits)
        assert all(mask & fixed_bits == fixed_bits for mask in masks)
        for bits in combinations(
            [b for b in range(64) if not fixed_bits >> b & 1], radius
        ):
            assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)
        fixed_bits = masks[0]


@pytest.mark.parametrize("bucket_size", [4, 256])
def test_preserves_connected_components_with_oversized_buckets_and_chains(
    spark, bucket_size
):
    rng = random.Random(4)
    center = rng.getrandbits(64)
    cluster = {
        center ^ sum(1 << b for b in rng.sample(range(40, 64), 4)) for _ in range(300)
    }
    chain = {(1 << 2 * k) - 1 for k in range(33)}
    fingerprints = [value - 2**63 for value in cluster | chain]
    fingerprints_df = table(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges = link_fingerprints(fingerprints_df, 2, bucket_size).collect()
    expected_edges = [
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= 2
    ]
    expected = find_connected_components(fingerprints, expected_edges)
    assert 2 < len(set(expected.values())) < len(fingerprints) / 2
    assert find_connected_components(fingerprints, edges) == expected


def test_near_duplicates_query_matches_brute_force(spark, tmp_path):
    edited_texts = [generate_text(n % 4, 900) + " tail" * (n // 4) for n in range(60)]
    values = [
        *EDGE_CASE_TEXTS,
        *edited_texts,
        generate_text(9).upper(),
        generate_text(9),
        generate_text(5, 50_000),
        "é x",
        "É x",
    ]
    docs = [make_doc(doc_id, text) for doc_id, text in enumerate(values)]
    write_parquet(tmp_path / "documents.parquet", SCHEMAS["documents"], docs)
    fingerprints = list(map(fingerprint, values))
    ids = range(len(values))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    component_ids = find_connected_components(ids, edges)
    result = sorted(near_duplicates(spark, str(tmp_path)).collect())
    assert result == [(n, f"{fingerprints[n]:016x}", component_ids[n]) for n in ids]


def test_deduplication_keeps_one_row_per_group(spark):
    unique_rows = [
        make_doc(1, generate_text(1)),
        make_doc(1, generate_text(2)),
        make_doc(None, generate_text(3)),
        make_doc(5, None, None, None),
    ]
    duplicate_rows = [make_doc(1, generate_text(1))] * 50 + [
        make_doc(None, generate_text(1)),
        make_doc(2, generate_text(2).upper()),
        make_doc(6, " "),
    ]
    docs = with_clashing_columns(documents(spark, unique_rows + duplicate_rows))
    expected = with_clashing_columns(documents(spark, unique_rows))
    assert rows(drop_near_duplicates(docs)) == rows(expected)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
