"""Test SimHash clustering and the Gray-order index against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from ledgerhouse.llm.gray_index import find_hamming_links
from ledgerhouse.llm.simhash import (
    deduplicate_by_group,
    near_duplicate_groups,
    cluster_by_simhash,
)
from tests.llm.support import (
    create_documents_df,
    reference_components,
    generate_text,
    table,
    with_edge_case_rows,
)
from tests.support import rows_of


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1))
        if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_simhash_clusters(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    indices = range(len(rows))
    edges = (
        (a, b)
        for a, b in combinations(indices, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    components = reference_components(indices, edges)
    component_ids = [
        min({rows[member][0] for member in components[i]} - {None}, default=None)
        for i in indices
    ]
    return [(rows[i][0], fingerprints[i], component_ids[i]) for i in indices]


@pytest.mark.parametrize(
    ("max_distance", "tile_codes"), [(4, 1 << 14), (4, 37), (7, 500)]
)
def test_hamming_link_components_match_brute_force(spark, max_distance, tile_codes):
    rng = random.Random(max_distance)
    codes = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(200))]
    for _ in range(1500):
        bits_to_flip = rng.sample(
            range(64), rng.choice([1, max_distance, max_distance, max_distance + 1])
        )
        codes.append(rng.choice(codes) ^ sum(1 << bit for bit in bits_to_flip))
    codes = np.unique(np.array(codes, np.uint64))
    signed = codes.view(np.int64)
    expected_links = signed[
        np.argwhere(np.bitwise_count(codes[:, None] ^ codes) <= max_distance)
    ].tolist()

    links = find_hamming_links(
        table(spark, "code long", zip(signed.tolist())), max_distance, tile_codes
    ).collect()
    assert reference_components(signed.tolist(), links) == reference_components(
        signed.tolist(), expected_links
    )


def test_clusters_edge_case_rows_and_keeps_one_document_per_cluster(spark):
    base_text = generate_text(1, 600)
    near_duplicates = [
        f"{base_text} {generate_text(2, extra_words)}"
        for extra_words in range(0, 120, 6)
    ]
    rows = with_edge_case_rows(
        [
            *near_duplicates,
            base_text.upper().replace(" ", "\r\n"),
            "a b c",
            "A  b c",
            "É",
            "é",
            generate_text(3, 40_000),
        ]
    )
    documents = create_documents_df(spark, rows)
    expected = reference_simhash_clusters(rows)
    groups = cluster_by_simhash(documents)
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in groups.collect()
    ]
    assert Counter(actual) == Counter(expected)
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, component_id in expected[:20]
                if component_id == 0
            }
        )
        > 3
    )

    deduplicated_df = deduplicate_by_group(documents, groups)
    assert deduplicated_df.columns == documents.columns
    representatives = {
        row
        for row, (doc_id, _, component_id) in zip(rows, expected)
        if doc_id == component_id
    }
    assert rows_of(deduplicated_df.select("doc_id", "text")) == Counter(representatives)


def test_report_matches_reference_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_simhash_clusters(rows)
    ]
    assert rows_of(near_duplicate_groups(spark, data_dir)) == Counter(expected)
