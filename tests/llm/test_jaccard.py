from collections import Counter
from itertools import combinations
from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, explode, when

from ledgermill.llm.jaccard import JaccardJoin, blocks, partitions
from ledgermill.llm.jaccard.partitions import ShingleSets, Similarity
from ledgermill.llm.jaccard.shared_keys import KEYS_PER_BUCKET, shared_keys
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    whitespace_words,
    row_counts,
    apply_random_edits,
    make_df,
    random_text,
    with_clashing_columns,
)


def generate_corpus():
    rng, texts = Random(8), []
    for n_words in [*range(5, 70), 120, 135, 260, 500]:
        original = random_text(rng, n_words)
        texts += [original, apply_random_edits(rng, original, 1 + n_words // 50)]
        texts.append(f"{original} {random_text(rng, 1 + n_words // 4)}")
    common_text = random_text(rng, 150)
    boilerplate = random_text(rng, 60)
    revision = random_text(rng, 200)
    texts += [
        apply_random_edits(rng, common_text, rng.randrange(6)) for _ in range(150)
    ] + [common_text.upper()] * 40
    texts += [
        f"{boilerplate} {random_text(rng, rng.randrange(1, 40))}" for _ in range(60)
    ]
    for _ in range(25):
        texts.append(revision := apply_random_edits(rng, revision, 3))
    # 12 of 16 shingles is exactly the threshold; 11 of 15 is just below it.
    texts += [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in zip("aabb", (16, 20, 15, 19))
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (8000, apply_random_edits(rng, LONG_TEXT, 500)),
        (8001, None),
    ]


DOCUMENTS = generate_corpus()


def shingles(text, width=5):
    words = whitespace_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def find_similar_pairs(sets, threshold_pct=75):
    overlaps = (
        (i, j, len(sets[i] & sets[j])) for i, j in combinations(range(len(sets)), 2)
    )
    pair_sizes = (
        (i, j, overlap, len(sets[i]) + len(sets[j]) - overlap)
        for i, j, overlap in overlaps
        if overlap
    )
    return {
        (i, j): overlap / union
        for i, j, overlap, union in pair_sizes
        if 100 * overlap >= threshold_pct * union
    }


def brute_force_clusters(documents):
    """Return each row's shingle set, the similar row pairs, and each row's connected component as a set of indices."""
    shingle_sets = [shingles(text) for _, text in documents]
    edges = find_similar_pairs(shingle_sets)
    components = [{row} for row in range(len(shingle_sets))]
    for left, right in edges:
        merged = components[left] | components[right]
        for row in merged:
            components[row] = merged
    return shingle_sets, edges, components


@pytest.fixture(scope="module")
def truth():
    return brute_force_clusters(DOCUMENTS)


@pytest.fixture(
    scope="module",
    params=[1 << 20, 12_000],
    ids=["groups fit a block", "groups span blocks"],
)
def join(spark, request):
    return JaccardJoin(
        with_clashing_columns(make_df(spark, DOCUMENTS)), block_bytes=request.param
    )


def test_groups_and_link_counts_match_brute_force(join, truth):
    shingle_sets, edges, components = truth
    degrees = Counter(row for edge in edges for row in edge)
    assert max(map(len, components)) > 100
    assert row_counts(join.groups()) == Counter(
        (
            doc_id,
            len(shingle_sets[row]),
            min(DOCUMENTS[member][0] for member in components[row]),
            degrees[row],
        )
        for row, (doc_id, _) in enumerate(DOCUMENTS)
    )


def test_pairs_returns_all_similar_pairs_of_distinct_shingle_sets(join, truth):
    shingle_sets, edges, _ = truth
    duplicates = {right for (_, right), jaccard in edges.items() if jaccard == 1}
    unique_edges = {
        edge: jaccard for edge, jaccard in edges.items() if not duplicates & set(edge)
    }
    expected = Counter(
        (*sorted(DOCUMENTS[row][0] for row in edge), jaccard)
        for edge, jaccard in unique_edges.items()
    )
    assert row_counts(join.pairs()) == expected


def test_deduplication_keeps_one_document_per_group(spark, join, truth):
    canonical = {
        min(component, key=lambda row: (DOCUMENTS[row][0], row))
        for component in truth[2]
    }
    expected_df = with_clashing_columns(
        make_df(spark, [DOCUMENTS[row] for row in canonical])
    )
    deduped_df = join.deduplicated()
    assert deduped_df.columns == expected_df.columns
    assert row_counts(deduped_df) == row_counts(expected_df)


def test_large_cluster_is_deduplicated_without_comparing_all_block_pairs(
    spark, monkeypatch
):
    rng = Random(5)
    common_text = random_text(rng, 100)
    texts = [f"{common_text} copy{i}" for i in range(600)]
    # The longest text of each triple joins the cluster only via the other two. The last five texts stay outside it.
    for suffix in (random_text(rng, 90).split() for _ in range(3)):
        texts += [" ".join([common_text, *suffix[:length]]) for length in (25, 55, 90)]
        texts.append(" ".join(suffix))
    texts += [
        " ".join(common_text.split()[start : start + 60]) for start in range(0, 50, 10)
    ]
    rng.shuffle(texts)
    documents = list(enumerate(texts))
    tiles_spy = Mock(wraps=blocks.tiles)
    monkeypatch.setattr("ledgermill.llm.jaccard.join.tiles", tiles_spy)

    deduped_df = JaccardJoin(
        make_df(spark, documents), block_bytes=12_000
    ).deduplicated()
    assert row_counts(deduped_df) == Counter(
        {documents[min(group)] for group in brute_force_clusters(documents)[2]}
    )
    n_blocks = tiles_spy.call_args.args[0].count()
    assert n_blocks > 80
    assert (
        sum(call.args[1].count() for call in tiles_spy.call_args_list) < 12 * n_blocks
    )


def test_duplicate_blank_rows_are_kept_even_if_their_id_has_links(spark):
    rows = [
        *[(1, "one text many times")] * 50,
        (1, None),
        (1, None),
        (1, " "),
        (1, " "),
    ]
    assert row_counts(JaccardJoin(make_df(spark, rows)).deduplicated()) == Counter(
        rows[49:]
    )


@pytest.mark.parametrize("percent", [30, 50, 75, 90, 100])
@pytest.mark.parametrize("spare_segments", [0, partitions.SPARE_SEGMENTS])
def test_any_probe_allocation_finds_all_smaller_similar_sets(
    monkeypatch, percent, spare_segments
):
    monkeypatch.setattr(partitions, "SPARE_SEGMENTS", spare_segments)
    rng = Random(percent)
    originals = [random_text(rng, rng.randrange(1, 80)) for _ in range(60)]
    texts = [
        apply_random_edits(rng, text, rng.randrange(2 + len(text) // 30))
        for text in originals
        for _ in range(6)
    ]
    shingle_sets = ShingleSets(pa.array(texts), Similarity(percent, 1))
    cost_rng = np.random.default_rng(0)
    indexed, probed = ([set() for _ in texts] for _ in range(2))
    probes = shingle_sets.probes(lambda rows, _: cost_rng.integers(9, size=len(rows)))
    for signatures_by_row, entries in (
        (indexed, shingle_sets.index_entries()),
        (probed, probes),
    ):
        for row, signature in zip(*entries):
            signatures_by_row[row].add(signature)
    edges = find_similar_pairs([shingles(text, 1) for text in texts], percent)
    assert edges
    for edge in edges:
        for smaller, larger in (edge, edge[::-1]):
            assert (
                shingle_sets.sizes[smaller] > shingle_sets.sizes[larger]
                or probed[larger] & indexed[smaller]
            )


def test_probes_avoid_long_posting_lists_of_shared_passage():
    rng = Random(1)
    passage = random_text(rng, 100)
    shingle_sets = ShingleSets(
        pa.array([f"{passage} {random_text(rng, 100)}" for _ in range(200)]),
        Similarity(),
    )
    list_lengths = Counter(shingle_sets.index_entries()[1].tolist())
    _, probed = shingle_sets.probes(
        lambda _, signatures: np.array(
            [list_lengths[s] - 1 for s in signatures.tolist()]
        )
    )
    assert max(list_lengths.values()) > 100
    assert {list_lengths[signature] for signature in probed.tolist()} == {1}


def test_shared_keys_matches_hot_key_across_partitions(spark):
    def generate_entries(batch):
        owners = batch["id"].to_numpy()
        yield owners, np.where((owners < 500) | (owners == 1500), 7, owners).astype(
            np.uint64
        )

    shared_rows = shared_keys(
        spark.range(0, 2000, numPartitions=2), generate_entries, 2000
    ).collect()
    assert sorted((row.owner, *row["keys"]) for row in shared_rows) == [
        (owner, 7) for owner in [*range(500), 1500]
    ]


@pytest.mark.parametrize("n_repeats", [8, 50])
def test_shared_keys_matches_repeated_owner_across_partitions(spark, n_repeats):
    def generate_entries(batch):
        for owner in batch["id"].to_pylist():
            keys = np.arange(100, dtype=np.uint64) + 40 * owner
            yield from [(np.full(len(keys), owner), keys)] * (1 if owner else n_repeats)

    shared_df = shared_keys(
        spark.range(2, numPartitions=2), generate_entries, 1000 * KEYS_PER_BUCKET
    )
    expected = Counter((owner, key) for owner in (0, 1) for key in range(40, 100))
    assert row_counts(shared_df.select("owner", explode("keys"))) == expected


def test_duplicates_spanning_batches_match_near_duplicate_in_another_partition(
    spark, monkeypatch
):
    # Use the bucket count of a large corpus so that a salted key rarely hashes to its unsalted bucket.
    monkeypatch.setattr("ledgermill.llm.jaccard.shared_keys._MIN_BUCKETS", 1000)
    text = random_text(Random(3), 60)
    n_copies = 80_000
    ids_df = (
        spark.range(2 * n_copies, numPartitions=2)
        .toDF("doc_id")
        .where(col("doc_id") <= n_copies)
    )
    join = JaccardJoin(
        ids_df.withColumn(
            "text", when(ids_df.doc_id < n_copies, text).otherwise(f"{text} more")
        )
    )
    assert row_counts(join.groups(), "component_id", "n_links") == {
        (0, n_copies): n_copies + 1
    }
    assert row_counts(join.deduplicated()) == {(0, text): 1}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "alone")]])
def test_tables_without_similar_pairs(spark, rows):
    join = JaccardJoin(make_df(spark, rows))
    assert row_counts(join.groups()) == Counter(
        (doc_id, len(shingles(text)), doc_id, 0) for doc_id, text in rows
    )
    assert row_counts(join.deduplicated()) == Counter(rows)
