from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, when

from ledgermill.llm.mixing import mix_sources, round_robin_weights
from ledgermill.sources.scratch import materialize
from tests.helpers import settings
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    whitespace_words,
    row_counts,
    make_df,
    random_text,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, source string"
RANDOM = Random(3)
SOURCES = ["web"] * 12 + ["Books"] * 4 + ["books"] * 3 + ["émail", None]
DOCUMENTS = [
    *(
        (n, random_text(RANDOM, RANDOM.randrange(1, 900)), RANDOM.choice(SOURCES))
        for n in range(400)
    ),
    (500, "only three words", "tiny"),
    (501, "", "silent"),
    *((*row, "web") for row in EDGE_CASE_ROWS),
]
BLOCK_WORDS = 64


def expected_targets():
    sizes = Counter()
    for _, text, source in DOCUMENTS:
        sizes[source] += len(whitespace_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped, targets = {
        source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_words = sizes.total() - sum(targets.values())
        shares = {
            source: remaining_words * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets, uncapped = targets | capped, {
            source: uncapped[source] for source in uncapped.keys() - capped.keys()
        }


@pytest.fixture(scope="module")
def documents(spark):
    return with_clashing_columns(make_df(spark, DOCUMENTS, SCHEMA))


@pytest.fixture(scope="module")
def mix(documents):
    return mix_sources(documents, round_robin_weights(1, 2, 3), block_words=BLOCK_WORDS)


def test_sources_meet_targets_with_at_most_three_epochs_per_document(mix):
    usage = mix.usage().collect()
    targets = expected_targets()
    sampled_words = Counter()
    assert Counter(row[:2] for row in usage) == Counter(
        (n, len(whitespace_words(text))) for n, text, _ in DOCUMENTS
    )
    for row in usage:
        sampled_words[row.source] += row.taken
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        assert (
            not row.size or abs(row.taken / row.size - row.target / row.source_size) < 1
        )
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)
    assert targets["tiny"] == 9


def test_slots_hold_fixed_size_blocks_and_every_prefix_follows_weights(mix):
    slots = defaultdict(list)
    targets = expected_targets()
    for row in mix.schedule.orderBy("slot", "place").collect():
        assert row.place == sum(chunk.n_words for chunk in slots[row.slot])
        assert 0 <= row.first_word < row.first_word + row.n_words <= row.size
        slots[row.slot].append(row)
    counts = Counter()
    for chunks in slots.values():
        ((source, block),) = {(chunk.source, chunk.block) for chunk in chunks}
        assert block == counts[source]
        assert sum(chunk.n_words for chunk in chunks) == min(
            BLOCK_WORDS, round(targets[source]) - block * BLOCK_WORDS
        )
        counts[source] += 1
        assert all(
            abs(counts[s] - counts.total() * target / sum(targets.values())) < 8
            for s, target in targets.items()
        )


def test_schedule_is_deterministic_regardless_of_partitioning(documents, mix):
    rerun = mix_sources(
        documents.repartition(7, "text"),
        round_robin_weights(1, 2, 3),
        block_words=BLOCK_WORDS,
    )
    columns = ("slot", "place", "doc_id", "first_word", "n_words")
    assert row_counts(rerun.schedule, *columns) == row_counts(mix.schedule, *columns)


def test_whole_documents_repeats_rows_by_rounded_epoch_count(documents, mix):
    mixed_df = mix.whole_documents(documents)
    expected = Counter()
    for row in mix.usage().where("size > 0").collect():
        expected[row.doc_id,] += int(row.taken / row.size + 0.5)
    assert mixed_df.columns == documents.columns
    assert set(row_counts(mixed_df)) <= set(row_counts(documents))
    assert row_counts(mixed_df, "doc_id") == expected


def test_whole_documents_shuffles_text_once(documents, mix):
    def get_exchange_schemas(node):
        children = (node.children().apply(n) for n in range(node.children().size()))
        child_schemas = [
            schema for child in children for schema in get_exchange_schemas(child)
        ]
        return (
            [node.schema().simpleString(), *child_schemas]
            if node.nodeName() == "Exchange"
            else child_schemas
        )

    materialized_df = materialize(
        documents.selectExpr("doc_id", "source", "text", "binary(text) AS payload"),
        "documents",
    )
    with settings(
        documents.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        plan = (
            mix.whole_documents(materialized_df)
            ._jdf.queryExecution()
            .executedPlan()
            .initialPlan()
        )
    assert sum("binary" in schema for schema in get_exchange_schemas(plan)) == 1


def test_per_source_weights_with_budget_exceeding_epoch_caps(documents):
    weight = when(col("source") == "tiny", 5).when(col("source") == "web", -1)
    sampled_df = (
        mix_sources(documents, weight, total_words=10**9, max_epochs=2)
        .usage()
        .where("taken > 0")
    )
    assert row_counts(sampled_df, "doc_id", "taken") == {(500, 6): 1}


def test_empty_table(spark):
    documents = make_df(spark, [], SCHEMA)
    mix = mix_sources(documents, round_robin_weights(1))
    assert mix.usage().count() == mix.whole_documents(documents).count() == 0
