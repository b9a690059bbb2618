"""Score texts with a hidden Markov language model trained using Baum-Welch.

Tokens are whitespace-delimited words with A-Z lowercased, plus one end-of-text token per text. A hidden
state emits a *symbol*. Every token seen at least five times gets a dedicated symbol; rarer tokens share
a symbol by suffix and are drawn from it in proportion to their count plus one. Each shared symbol
reserves one pseudocount for unseen tokens. Every token in the training corpus therefore has its own
probability, while the broadcast tables stay a fixed size:

- Token counts and symbol emissions grow with the corpus. Those of the most frequent words are
  broadcast, and the rest stay in Spark tables and are looked up with a join.
- In each Baum-Welch iteration, every block of texts is joined with the emissions of its words and runs
  forward-backward, and the expected counts are summed across blocks. Blocks are processed in rounds,
  and each round's shuffle files are released before the next begins.
- A text's score is its exact likelihood under the model, computed with the scaled forward algorithm.

See Rabiner, "A tutorial on hidden Markov models" (1989).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    nvl,
    repeat,
    size,
    struct,
    unhex,
    when,
)

from ledgermill.llm.support import word_shards
from ledgermill.llm.support.chains import MarkovChains
from ledgermill.llm.support.hashing import HashIndex
from ledgermill.llm.support.ragged import (
    list_array,
    chunk_by_size,
    sizes_to_offsets,
    pack,
    row_sums,
    struct_array,
    unpack,
)
from ledgermill.llm.support.tasks import (
    Batches,
    map_batches,
    slice_by_bytes,
    make_text_udf,
)
from ledgermill.llm.support.words import Words
from ledgermill.sources.scratch import (
    materialize,
    materialize_and_measure,
    materialize_at,
    scratch_path,
    short_lived_scratch,
    short_lived_shuffles,
)

N_STATES = 8
ITERATIONS = 4
MAX_EMISSION_WORDS = 1 << 15
MAX_BROADCAST_WORDS = 1 << 19

# Symbol id layout: shared suffix symbols, the end-of-text token, then dedicated word symbols.
_SUFFIX_BYTES = 3
_END = _N_ENDINGS = 1 << 12
# Key of the end-of-text token in the counts table. Words are never empty, so it cannot collide.
_END_WORD = ""
# Rarer words give too little evidence about their states to get a dedicated symbol.
_MIN_EMISSION_WORD_COUNT = 5
# Smooth each state's emissions toward the corpus distribution, with a prior worth this many tokens
# and at least this fraction of the state's expected emissions.
_PRIOR_TOKENS, _PRIOR_SHARE = 1_000, 1e-3
_MIN_TRANSITION = 1e-6
_CHUNK_STEPS = 2048
_SLICE_BYTES = 4 << 20
_SLICE_TOKENS = 1 << 19
_COUNTS_PER_TASK = 1 << 20
# Approximate total word occurrences per shard, which bounds the data shuffled between it and the blocks.
_SHARD_TOKENS = 1 << 19
# Broadcast symbol counts are aggregated using one group per this many corpus tokens.
_GROUP_TOKENS = 1 << 22
_TURNS = 3


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words with their counts and symbols, and each broadcast symbol's mass.

    A symbol's mass is the sum of its add-one counts. ``total_mass`` includes the words whose emissions
    are looked up with a join. These use their suffix symbol until the join, and are partitioned into
    ``n_shards`` shards.
    """

    index: HashIndex
    counts: np.ndarray
    symbols: np.ndarray
    masses: np.ndarray
    total_mass: float
    n_shards: int

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token symbols, their per-text offsets, and each word's vocabulary index (-1 if absent)."""
        word_ids = self.index.find(words.hashes())
        symbols = _suffix_symbols(words)
        is_common = word_ids >= 0
        symbols[is_common] = self.symbols[word_ids[is_common]]
        return (
            np.insert(symbols, words.offsets[1:], _END),
            words.offsets + np.arange(len(words.offsets)),
            word_ids,
        )


@dataclass(frozen=True)
class Parameters:
    """HMM parameters.

    ``lifts[state, symbol]`` is the emission probability divided by the symbol's fraction of the total mass.
    """

    initial: np.ndarray
    transitions: np.ndarray
    lifts: np.ndarray

    def on(
        self, chains: MarkovChains, symbols: np.ndarray, dtype: type
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the initial probabilities, transitions and emission weights for inference over ``chains``."""
        weights = self.lifts.astype(dtype).take(symbols[chains.positions], axis=1)
        return self.initial.astype(dtype), self.transitions.astype(dtype), weights


@dataclass(frozen=True)
class HiddenMarkovModel:
    """A trained model. ``shards`` holds the lifts of symbols not in ``parameters``; see :mod:`word_shards`."""

    vocabulary: Vocabulary
    parameters: Parameters
    shards: DataFrame
    rare_words: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct_tokens: int

    @property
    def word_lifts(self) -> DataFrame:
        """One row per word in ``shards``, with ``word``, ``n`` and a lift column per state."""
        state_columns = [
            f"state{state}" for state in range(len(self.parameters.initial))
        ]

        def unpack_shard(shard: pa.Table) -> pa.Table:
            words = word_shards.unpack_words(shard).flatten()
            counts = shard["n"].combine_chunks().flatten()
            return pa.table(
                [
                    words,
                    counts,
                    *word_shards.unpack_vectors(shard, len(state_columns)).T,
                ],
                names=["word", "n", *state_columns],
            )

        schema = "word string, n long, " + ", ".join(
            f"{name} float" for name in state_columns
        )
        return self.shards.groupBy("shard").applyInArrow(unpack_shard, schema)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row.

        ``score`` is the model's log10 probability of the full text, and ``base_score`` is that of an add-one
        smoothed unigram baseline. ``n_known`` counts the tokens seen in training. A null or empty text
        contains only the end-of-text token. Duplicate rows are preserved, null ids are passed through,
        and other columns are ignored.
        """
        id_type = documents.select("doc_id").dtypes[0][1]
        fields = f"doc_id {id_type}, n_words long, n_common long, log_counts double, rare array<string>"
        with short_lived_shuffles(documents.sparkSession):
            blocks = _EncodedBlocks(
                documents.select("doc_id", "text"), self.vocabulary, self.shards, fields
            )
            round_results = blocks.map(
                _score_block, self.parameters, self.shards, f"{fields}, log_lift double"
            )
            row_no = monotonically_increasing_id() * _TURNS
            materialized = [
                materialize(df.withColumn("row_no", row_no + i), "scored-texts")
                for i, df in enumerate(round_results)
            ]
        text_stats = reduce(DataFrame.union, materialized)

        rare_stats = text_stats.select("row_no", explode("rare").alias("word")).join(
            self.rare_words, "word"
        )
        rare_stats = rare_stats.groupBy("row_no").agg(
            count("n").alias("n_rare"), expr("sum(log10(n + 1)) AS log_rare")
        )
        joined = (
            text_stats.drop("rare")
            .join(rare_stats, "row_no", "left")
            .fillna(0, ["n_rare", "log_rare"])
        )
        n_tokens = col("n_words") + 1
        log_counts = col("log_counts") + col("log_rare") + math.log10(self.n_texts + 1)
        return joined.select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (col("n_common") + col("n_rare") + min(self.n_texts, 1)).alias("n_known"),
            (
                log_counts
                - n_tokens * math.log10(self.n_tokens + self.n_distinct_tokens + 1)
            ).alias("base_score"),
            (
                log_counts
                - n_tokens * math.log10(self.vocabulary.total_mass)
                + col("log_lift")
            ).alias("score"),
        )


def train_language_model(
    documents: DataFrame,
    n_states: int = N_STATES,
    iterations: int = ITERATIONS,
    own_symbol_words: int = MAX_EMISSION_WORDS,
    broadcast_words: int = MAX_BROADCAST_WORDS,
    seed: int = 0,
) -> HiddenMarkovModel:
    """Train on the full ``text`` of every row. Duplicate rows count separately, and null is treated as empty.

    Emissions are broadcast for at most ``own_symbol_words`` words and counts for at most ``broadcast_words``;
    the rest are looked up with a join. On empty input, all tokens are unknown and equally likely.
    """
    if not own_symbol_words <= min(broadcast_words, np.iinfo(np.uint16).max - _END):
        raise ValueError(
            "own_symbol_words must fit 16 bits and not exceed broadcast_words"
        )
    spark = documents.sparkSession
    texts = documents.select("text")
    aggregated = (
        map_batches(texts, _count_words, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    is_end = col("word") == _END_WORD
    totals = struct(F.sum(when(is_end, col("n"))), F.sum("n"), count("n"))
    with short_lived_shuffles(spark):
        token_counts, (n_texts, n_tokens, n_distinct) = materialize_and_measure(
            aggregated, "word-counts", totals
        )
        word_counts = token_counts.where(~is_end)
        vocabulary, rare_words, joined_words = _build_vocabulary(
            word_counts, n_texts or 0, own_symbol_words, broadcast_words
        )
        initial_parameters = _initialize_parameters(
            n_states, vocabulary.masses / vocabulary.total_mass, seed
        )
        parameters, shards = _baum_welch(
            texts, vocabulary, joined_words, initial_parameters, iterations
        )
    return HiddenMarkovModel(
        vocabulary,
        parameters,
        shards,
        rare_words,
        n_texts or 0,
        n_tokens or 0,
        n_distinct,
    )


def _baum_welch(
    texts: DataFrame,
    vocabulary: Vocabulary,
    joined_words: DataFrame,
    parameters: Parameters,
    iterations: int,
) -> tuple[Parameters, DataFrame]:
    """Return the fitted ``parameters`` and the shards of ``joined_words``, whose lifts are initialized to 1."""
    spark = texts.sparkSession
    shards = word_shards.shard_words(joined_words, vocabulary.n_shards)
    ones_hex = lit(np.ones(len(parameters.initial), np.float32).tobytes().hex())
    shards = materialize(
        shards.withColumn("vectors", unhex(repeat(ones_hex, size("n")))), "word-lifts"
    )
    paths = [scratch_path(spark, "word-lifts") for _ in range(iterations)]
    with short_lived_scratch(spark):
        blocks = _EncodedBlocks(texts, vocabulary, shards)
        for path in paths:
            with short_lived_scratch(spark):
                counts = _expected_counts(
                    blocks,
                    parameters,
                    shards,
                    int(vocabulary.total_mass) // _GROUP_TOKENS + 1,
                )
                parameters, shards = _reestimate_parameters(*counts, shards, vocabulary)
                shards = materialize_at(shards, path)
    return parameters, shards


class _EncodedBlocks:
    """Encoded texts in bounded-size blocks, so a word's emissions are shuffled once per block, not per token.

    If ``fields``, the output schema of :func:`_read`, is given, each block also stores that output as ``texts``.
    """

    def __init__(
        self,
        rows: DataFrame,
        vocabulary: Vocabulary,
        shards: DataFrame,
        fields: str | None = None,
    ):
        vocabulary_bc = rows.sparkSession.sparkContext.broadcast(vocabulary)

        def encode(batches: Batches) -> Batches:
            for batch in batches:
                for chunk in slice_by_bytes(batch["text"], _SLICE_BYTES):
                    yield _block(
                        Words(batch["text"][chunk]),
                        vocabulary_bc.value,
                        batch["doc_id"][chunk] if fields else None,
                    )

        schema = f"symbols binary, sizes binary, endings binary, requests {word_shards.REQUESTS_TYPE}"
        encoded = map_batches(
            rows,
            encode,
            f"{schema}, texts array<struct<{fields}>>" if fields else schema,
        )
        blocks = materialize(
            encoded.withColumn("block", monotonically_increasing_id()), "symbols"
        )
        requests = blocks.select("block", inline("requests"))
        self._places = materialize(
            word_shards.find_words(requests, shards), "word-places"
        )
        self._blocks = blocks.drop("requests")
        self._n_turns = _TURNS if vocabulary.n_shards > 1 else 1

    def map(
        self,
        func: Callable[..., pa.Table],
        parameters: Parameters,
        shards: DataFrame,
        schema: str,
    ) -> Iterator[DataFrame]:
        """Apply ``func`` to each block, its symbols, their parameters, and the joined rows of non-broadcast symbols.

        Yields one DataFrame per round. Every block belongs to exactly one round.
        """
        parameters_bc = shards.sparkSession.sparkContext.broadcast(parameters)

        def process_block(block: pa.Table, found: pa.Table) -> pa.Table:
            return func(
                block, *_resolve_symbols(block, found, parameters_bc.value), found
            )

        for round_index in range(self._n_turns):
            is_in_round = col("block") % self._n_turns == round_index
            vectors = word_shards.fetch_vectors(
                self._places.where(is_in_round), shards, len(parameters.initial)
            )
            cogrouped = (
                self._blocks.where(is_in_round)
                .groupBy("block")
                .cogroup(vectors.groupBy("block"))
            )
            yield cogrouped.applyInArrow(process_block, schema)


def _block(
    words: Words, vocabulary: Vocabulary, doc_ids: pa.Array | None
) -> pa.RecordBatch:
    """Encode ``words`` as one row. Words with no dedicated broadcast symbol get ids after the broadcast symbols."""
    symbols, offsets, word_ids = vocabulary.encode(words)
    needs_lookup = symbols < _END
    lookup_words = words.strings(
        np.flatnonzero(needs_lookup[symbols != _END])
    ).dictionary_encode()
    requests, order = word_shards.build_lookup_requests(
        lookup_words.dictionary, vocabulary.n_shards
    )
    positions = np.argsort(order)[lookup_words.indices.to_numpy()]
    suffixes = np.empty(len(order), np.uint16)
    suffixes[positions] = symbols[needs_lookup]
    symbols = symbols.astype(np.uint32)
    symbols[needs_lookup] = len(vocabulary.masses) + positions
    numeric_columns = {
        "symbols": symbols,
        "sizes": np.diff(offsets),
        "endings": suffixes,
    }
    list_columns = {"requests": requests}
    if doc_ids is not None:
        list_columns["texts"] = _read(doc_ids, words, word_ids, vocabulary)
    return pa.record_batch(
        {
            name: pack(values, sizes_to_offsets([len(values)]))
            for name, values in numeric_columns.items()
        }
        | {
            name: list_array(sizes_to_offsets([len(values)]), values)
            for name, values in list_columns.items()
        }
    )


def _resolve_symbols(
    block: pa.Table, found: pa.Table, parameters: Parameters
) -> tuple[np.ndarray, Parameters]:
    """Add symbols and lifts for the join matches in ``found``. Unmatched words fall back to their suffix symbol."""
    n_states, n_symbols = parameters.lifts.shape
    symbol_map = np.append(np.arange(n_symbols), unpack(block["endings"], np.uint16)[0])
    positions = unpack(found["places"], np.int32)[0]
    symbol_map[n_symbols + positions] = n_symbols + np.arange(len(positions))
    lifts = np.hstack([parameters.lifts, word_shards.unpack_vectors(found, n_states).T])
    return symbol_map[unpack(block["symbols"], np.uint32)[0]], replace(
        parameters, lifts=lifts
    )


def _count_words(batches: Batches) -> Batches:
    """Yield word counts, pre-aggregated within the task using a bounded buffer."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        table = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return (
            table.select(["word", "n_sum"]).rename_columns(["word", "n"]).to_batches()
        )

    buffer: list[pa.Table] = []
    for batch in batches:
        buffer.append(pa.table({"word": [_END_WORD], "n": [len(batch)]}))
        for chunk in slice_by_bytes(batch["text"], _SLICE_BYTES):
            buffer.append(
                pa.table(
                    Words(batch["text"][chunk]).strings().value_counts().flatten(),
                    names=["word", "n"],
                )
            )
            if sum(map(len, buffer)) >= _COUNTS_PER_TASK:
                yield from merge_counts(buffer)
                buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _build_vocabulary(
    word_counts: DataFrame, n_texts: int, max_dedicated: int, max_broadcast: int
) -> tuple[Vocabulary, DataFrame, DataFrame]:
    """Return the bounded vocabulary of common words, counts of all others, and counts of words with joined emissions."""
    spark = word_counts.sparkSession
    histogram = (
        word_counts.groupBy("n")
        .count()
        .orderBy(desc("n"))
        .limit(max_broadcast + 1)
        .toArrow()
    )
    frequencies = histogram["n"].to_numpy()
    cumulative_words = histogram["count"].to_numpy().cumsum()
    min_common_count = (
        int(frequencies[cumulative_words > max_broadcast].max(initial=0)) + 1
    )
    min_dedicated_count = max(
        int(frequencies[cumulative_words > max_dedicated].max(initial=0)) + 1,
        _MIN_EMISSION_WORD_COUNT,
    )

    suffix = make_text_udf(
        spark, lambda words: pa.array(_suffix_symbols(Words(words)), pa.int32()), "int"
    )("word")
    word_hash = make_text_udf(
        spark, lambda words: pa.array(Words(words).hashes().view(np.int64)), "long"
    )("word")
    rare_words = word_counts.where(col("n") < min_common_count)
    joined_words = word_counts.where(
        col("n").between(_MIN_EMISSION_WORD_COUNT, min_dedicated_count - 1)
    )
    joined_words, joined_mass = materialize_and_measure(
        joined_words, "joined-words", F.sum(col("n") + 1)
    )
    suffix_words = rare_words.where(col("n") < _MIN_EMISSION_WORD_COUNT)
    suffix_masses = (
        suffix_words.groupBy(suffix.alias("ending"))
        .agg(F.sum(col("n") + 1).alias("mass"))
        .toArrow()
    )
    common_words = (
        word_counts.where(col("n") >= min_common_count)
        .select(word_hash.alias("hash"), "n", suffix.alias("ending"))
        .toArrow()
    )
    hashes, counts, suffixes = (
        column.to_numpy()
        for column in common_words.sort_by([("n", "descending"), ("hash", "ascending")])
    )

    symbols = np.where(
        counts >= min_dedicated_count, _END + 1 + np.arange(len(counts)), suffixes
    ).astype(np.uint16)
    is_joined = (counts >= _MIN_EMISSION_WORD_COUNT) & (counts < min_dedicated_count)
    masses = np.bincount(
        symbols, np.where(is_joined, 0.0, counts + 1.0), minlength=_END + 1
    ).astype(np.float64)
    masses[suffix_masses["ending"].to_numpy()] += suffix_masses["mass"].to_numpy()
    masses[:_N_ENDINGS] += 1
    masses[_END] = n_texts + 1
    total_mass = float(masses.sum() + (joined_mass or 0))
    index = HashIndex.of(hashes.view(np.uint64))
    n_shards = (joined_mass or 0) // _SHARD_TOKENS + 1
    return (
        Vocabulary(index, counts, symbols, masses, total_mass, n_shards),
        rare_words,
        joined_words,
    )


def _suffix_symbols(words: Words) -> np.ndarray:
    return (words.suffix_hashes(_SUFFIX_BYTES) & _N_ENDINGS - 1).astype(np.uint16)


def _initialize_parameters(
    n_states: int, symbol_probs: np.ndarray, seed: int
) -> Parameters:
    """Initialize random emissions and high self-transition probabilities.

    Long token spans then determine the state, so the states separate within a few iterations.
    """
    lifts = np.random.default_rng(seed).lognormal(
        sigma=np.where(symbol_probs > 1e-3, 1.0, 0.1),
        size=(n_states, len(symbol_probs)),
    )
    transitions = 0.995 * np.eye(n_states) + 0.005 / n_states
    return Parameters(
        np.full(n_states, 1 / n_states),
        transitions,
        lifts * symbol_probs.sum() / (lifts @ symbol_probs)[:, None],
    )


def _expected_counts(
    blocks: _EncodedBlocks, parameters: Parameters, shards: DataFrame, n_groups: int
) -> tuple[np.ndarray, DataFrame, np.ndarray]:
    """Run the E-step. Return a count matrix, a DataFrame of joined word counts, and that DataFrame's per-state totals.

    Each matrix row holds one state's expected emissions of each broadcast symbol, then its transitions
    to each state, then its initial-state count.
    """
    n_states, n_symbols = parameters.lifts.shape
    is_joined = col("shard") >= 0
    joined_sums = struct(
        *(
            nvl(F.sum(when(is_joined, col("total")[state])), lit(0.0))
            for state in range(n_states)
        )
    )
    round_results = blocks.map(
        partial(_block_expected_counts, n_groups),
        parameters,
        shards,
        word_shards.PARTS_SCHEMA,
    )
    round_sums = (
        word_shards.sum_parts(partial_counts, n_states)
        for partial_counts in round_results
    )
    materialized, joined_totals = zip(
        *(
            materialize_and_measure(df, "expected-counts", joined_sums)
            for df in round_sums
        )
    )
    counts = reduce(DataFrame.union, materialized).drop("total")
    totals = word_shards.sum_by_slot(
        counts.where(~is_joined).toArrow(), n_symbols + n_states + 1, n_states
    )
    return totals.T, counts.where(is_joined), np.sum(joined_totals, axis=0)


def _block_expected_counts(
    n_groups: int,
    block: pa.Table,
    symbols: np.ndarray,
    parameters: Parameters,
    found: pa.Table,
) -> pa.Table:
    """Compute one block's expected counts, keyed by shard.

    Counts of joined words go to those words' shards, and all others to ``n_groups`` shards with negative ids.
    """
    (n_states, n_symbols), sizes = (
        parameters.lifts.shape,
        unpack(block["sizes"], np.int64)[0],
    )
    emissions = np.zeros((n_states, n_symbols))
    transitions = np.zeros((n_states, n_states + 1))
    offsets = sizes_to_offsets(sizes)
    for chunk in chunk_by_size(sizes, _SLICE_TOKENS):
        chains = MarkovChains(sizes_to_offsets(sizes[chunk]), _CHUNK_STEPS)
        chunk_symbols = symbols[offsets[chunk.start] : offsets[chunk.stop]]
        posterior, observations = (
            chains.posterior(*parameters.on(chains, chunk_symbols, np.float32)),
            chunk_symbols[chains.positions],
        )
        emissions += [
            np.bincount(observations, row, n_symbols) for row in posterior.marginals
        ]
        transitions += np.column_stack([posterior.transitions, posterior.initial])
    slots, slot_offsets = unpack(found["slots"], np.int32)
    broadcast_counts, joined_counts = np.hsplit(emissions, [n_symbols - len(slots)])
    counts = np.hstack([broadcast_counts, transitions])
    nonzero_slots = np.flatnonzero(counts.any(axis=0))
    shard_ids = np.append(
        -1 - nonzero_slots % n_groups,
        np.repeat(found["shard"].to_numpy(), np.diff(slot_offsets)),
    )
    vectors = np.vstack([counts[:, nonzero_slots].T, joined_counts.T], dtype=np.float32)
    return word_shards.pack_vectors_by_shard(
        shard_ids, np.append(nonzero_slots, slots), vectors
    )


def _reestimate_parameters(
    counts: np.ndarray,
    joined_counts: DataFrame,
    joined_totals: np.ndarray,
    shards: DataFrame,
    vocabulary: Vocabulary,
) -> tuple[Parameters, DataFrame]:
    symbol_probs = vocabulary.masses / vocabulary.total_mass
    total_mass = vocabulary.total_mass
    emissions = counts[:, : len(symbol_probs)]
    transitions = counts[:, len(symbol_probs) : -1]
    initial = counts[:, -1]
    state_totals = emissions.sum(axis=1, keepdims=True) + joined_totals[:, None]
    prior = np.maximum(_PRIOR_TOKENS, _PRIOR_SHARE * state_totals)

    def to_probabilities(expected: np.ndarray) -> np.ndarray:
        smoothed = expected + np.maximum(
            0.01, _MIN_TRANSITION * expected.sum(axis=-1, keepdims=True)
        )
        return smoothed / smoothed.sum(axis=-1, keepdims=True)

    def compute_joined_lifts(
        expected: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        return (expected * total_mass / (word_counts + 1) + prior.T) / (
            state_totals + prior
        ).T

    lifts = np.ascontiguousarray(
        (emissions / symbol_probs + prior) / (state_totals + prior)
    )
    shards = word_shards.with_vectors(
        shards, joined_counts, len(counts), compute_joined_lifts
    )
    return (
        Parameters(to_probabilities(initial), to_probabilities(transitions), lifts),
        shards,
    )


def _read(
    doc_ids: pa.Array, words: Words, found: np.ndarray, vocabulary: Vocabulary
) -> pa.StructArray:
    """Compute per-text statistics from the broadcast vocabulary, and list the words missing from it."""
    rare_indices = np.flatnonzero(found < 0)
    log_counts = np.append(np.log10(vocabulary.counts + 1), 0.0)
    return struct_array(
        doc_id=doc_ids,
        n_words=words.counts,
        n_common=row_sums(found >= 0, words.offsets),
        log_counts=row_sums(log_counts[found], words.offsets),
        rare=list_array(
            np.searchsorted(rare_indices, words.offsets), words.strings(rare_indices)
        ),
    )


def _score_block(
    block: pa.Table, symbols: np.ndarray, parameters: Parameters, _: pa.Table
) -> pa.Table:
    chains = MarkovChains(
        sizes_to_offsets(unpack(block["sizes"], np.int64)[0]), _CHUNK_STEPS
    )
    log_lift = chains.log_weight(
        *parameters.on(chains, symbols, np.float64)
    ) / math.log(10)
    text_stats = pa.Table.from_struct_array(block["texts"].combine_chunks().flatten())
    return text_stats.append_column("log_lift", pa.array(log_lift))
