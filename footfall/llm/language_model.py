"""Text scoring with a word-level probabilistic suffix tree.

The tree follows Ron, Singer and Tishby, "The power of amnesia", 1996. A context is a candidate if
it precedes a minimum number of tokens, and is retained if its next-token distribution diverges
enough from its parent's. Each distribution is interpolated with its parent's, with additive
smoothing at the root, and a token is scored using the longest retained suffix of its history.

The number of contexts and of next-token counts is unbounded. The most frequent contexts are
broadcast to every task. Their counts are sharded by token, and tokens are shuffled to their shard
for scoring. Only the most frequent tokens, which would cause skew, are scored map-side. All other
contexts are sharded by context; see :mod:`footfall.llm.rare_contexts`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.functions.sql import columns
from footfall.llm.arrays import buckets, hash_combine, mix64, owners
from footfall.llm.context_tree import (
    COUNTS_CODEC,
    ROOT,
    INTERPOLATION_WEIGHTS,
    ContextTree,
    NextTokenCounts,
    count_pairs,
    find_frequent_contexts,
    sum_pair_counts,
    tokenize_texts,
)
from footfall.llm.documents import (
    CHUNK_BYTES,
    Batches,
    chunks,
    deduplicate_by_id,
    map_batches,
)
from footfall.llm.key_tables import KeyIndex, factorize_keys
from footfall.llm.parcels import RecordCodec
from footfall.llm.rare_contexts import (
    NUM_PARTS,
    ContextPart,
    RareContexts,
    assign_salted_shard,
    fit_rare_contexts,
)
from footfall.plans.lineage import materialise

_LOOKUPS_CODEC = RecordCodec(token="u8", node="u4", doc_id="i8", n="u4")
_PARTIAL_SCORES_CODEC = RecordCodec(
    doc_id="i8", n_known="u4", base_score="f8", score="f8"
)
_SCORE_SUMS_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
_COUNT_CHUNK_BYTES = 4 * CHUNK_BYTES


@dataclass(frozen=True)
class TreeSettings:
    """Training and partitioning settings for the tree. Partitioning does not affect scores."""

    max_depth: int = 4
    # Contexts preceding this fraction of the training tokens are broadcast; the rest are sharded.
    broadcast_share: float = 5e-5
    # Minimum number of training tokens a context must precede to be a candidate.
    min_count: int = 4
    # Minimum gain in nats needed to retain a context: per following token, and in total.
    min_divergence: float = 0.01
    min_gain: float = 5.0
    pseudo_count: float = 0.1
    shard_tokens: int = 1_500_000
    # Maximum number of counts to broadcast: common tokens times contexts.
    broadcast_counts: int = 4_000_000

    def trust(self, gains: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Return each context's best interpolation weight, or zero if its gain is too small."""
        required_gain = np.maximum(self.min_gain, self.min_divergence * totals)
        return np.where(
            gains.max(axis=1) >= required_gain,
            INTERPOLATION_WEIGHTS[gains.argmax(axis=1)],
            0,
        )


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted tree, with common-token counts in memory and all other counts in a DataFrame.

    ``tree`` holds the most frequent contexts, and ``rare`` holds the rest.
    """

    tree: ContextTree
    common: dict[str, np.ndarray]
    counts: DataFrame
    shards: int
    rare: tuple[RareContexts, ...] = ()

    @property
    def retained_contexts(self) -> int:
        """Number of contexts that passed the divergence test."""
        return int((self.tree.trust > 0).sum()) + sum(part.size for part in self.rare)

    def score(
        self, docs: DataFrame, shard_tokens: int = TreeSettings.shard_tokens
    ) -> DataFrame:
        """Return one row per document, with the log10 probability of its tokens as ``score``.

        ``base_score`` uses only the root (unigram) distribution. The scores and ``n_tokens``
        include the end token. ``n_known`` counts the tokens seen in training, and ``train_tokens``
        is the training token count. Null, empty or blank text consists of just the end token.
        Rows with a null id are skipped, ids are deduplicated, other columns are ignored, and
        empty input returns no rows.
        """
        docs = deduplicate_by_id(docs)
        num_shards = self.shards
        common_broadcast = docs.sparkSession.sparkContext.broadcast(
            NextTokenCounts(self.tree, self.common)
        )

        def score_common(batches: Batches) -> Batches:
            return _score_common_tokens(common_broadcast.value, batches)

        common_scores = materialise(
            map_batches(docs, score_common, _SCORE_SUMS_SCHEMA), "scores"
        )
        totals = common_scores.selectExpr(
            "coalesce(sum(n_tokens), 0)", "coalesce(sum(n_known), 0)"
        )
        n_tokens, n_common = totals.first()
        num_replicas = (n_tokens - n_common) // (num_shards * shard_tokens) + 1

        def emit_lookups(batches: Batches) -> Batches:
            return _emit_lookups(
                common_broadcast.value, num_shards, num_replicas, batches
            )

        def score_shard(lookups: pa.Table, counts: pa.Table) -> pa.Table:
            token_counts = NextTokenCounts.from_parcels(
                common_broadcast.value.tree, counts
            )
            return _score_lookups(
                token_counts, _LOOKUPS_CODEC.unpack(lookups), num_shards * num_replicas
            )

        replicate_expr = f"explode(sequence(shard * {num_replicas}, (shard + 1) * {num_replicas} - 1)) AS shard"
        sharded_scores = (
            map_batches(docs, emit_lookups, _LOOKUPS_CODEC.schema)
            .groupBy("shard")
            .cogroup(
                self.counts.selectExpr(replicate_expr, "token", "node", "n").groupBy(
                    "shard"
                )
            )
            .applyInArrow(score_shard, _PARTIAL_SCORES_CODEC.schema)
            .groupBy("shard")
            .applyInArrow(_sum_partial_scores, _SCORE_SUMS_SCHEMA)
        )
        aggregations = columns(
            n_tokens="sum(n_tokens)",
            n_known="sum(n_known)",
            train_tokens=f"{int(self.tree.totals[ROOT])}L",
            base_score="sum(base_score)",
            score="sum(score)",
        )
        scores = common_scores.union(sharded_scores)
        tree_broadcast = docs.sparkSession.sparkContext.broadcast(self.tree)
        for rare in self.rare:
            if rare.size:
                rare_replicas = round(
                    n_tokens / (NUM_PARTS * rare.part.shards * shard_tokens)
                )
                rare_scores = rare.score(docs, tree_broadcast, max(rare_replicas, 1))
                scores = scores.unionByName(rare_scores, allowMissingColumns=True)
        return scores.groupBy("doc_id").agg(*aggregations)


def fit_suffix_tree(
    docs: DataFrame, settings: TreeSettings = TreeSettings()
) -> SuffixTreeModel:
    """Fit a suffix tree on all tokens, handling nulls and duplicate ids as scoring does.

    With no training documents, the only outcome is an unknown token, so all scores are zero.
    """
    docs = deduplicate_by_id(docs)
    tree, n_tokens = _build_common_tree(docs, settings)
    num_shards = n_tokens // settings.shard_tokens + 1
    unigram_nodes = np.flatnonzero(tree.depths == 1)
    nodes_by_frequency = unigram_nodes[
        np.argsort(-tree.totals[unigram_nodes], kind="stable")
    ]
    # A single-token context has the same hash as its token.
    common_tokens = tree.hashes[
        nodes_by_frequency[: settings.broadcast_counts // len(tree.hashes)]
    ]

    def merge_counts(packed_counts: pa.Table) -> pa.Table:
        counts = sum_pair_counts(*COUNTS_CODEC.unpack(packed_counts).values())
        shard_ids = np.full(len(counts["n"]), packed_counts["shard"][0].as_py())
        return pa.table(COUNTS_CODEC.pack(shard_ids, counts))

    partial_counts = map_batches(
        docs, partial(_count, tree, common_tokens, num_shards), COUNTS_CODEC.schema
    )
    merged_counts = materialise(
        partial_counts.groupBy("shard").applyInArrow(merge_counts, COUNTS_CODEC.schema),
        "followers",
    )
    common_counts = COUNTS_CODEC.unpack(
        merged_counts.where(f"shard >= {num_shards}").toArrow()
    )
    model = SuffixTreeModel(
        tree, common_counts, merged_counts.where(f"shard < {num_shards}"), num_shards
    )

    totals, distinct_counts = _sum_shards(
        model, lambda shard: np.column_stack(shard.totals())
    ).T
    model = replace(
        model,
        tree=replace(tree, totals=totals, distinct_tokens=int(distinct_counts[ROOT])),
    )
    min_count = max(2, settings.min_count)
    is_frequent = totals >= min_count
    for depth in np.unique(tree.depths[is_frequent & (tree.depths > 0)]):
        model = _fit_interpolation_weights(
            model, np.flatnonzero(is_frequent & (tree.depths == depth)), settings
        )

    common_broadcast = docs.sparkSession.sparkContext.broadcast(
        NextTokenCounts(model.tree, model.common)
    )
    parts = (
        ContextPart(index, settings.max_depth, -(-num_shards // NUM_PARTS))
        for index in range(NUM_PARTS)
    )
    rare = tuple(
        fit_rare_contexts(
            docs,
            part,
            common_broadcast,
            model.counts,
            num_shards,
            min_count,
            settings.trust,
        )
        for part in parts
    )
    common_broadcast.destroy()
    return replace(model, rare=rare)


def _build_common_tree(
    docs: DataFrame, settings: TreeSettings
) -> tuple[ContextTree, int]:
    """Return the tree to broadcast (all common contexts and a few others) and the token count.

    Each chunk emits the contexts that reach half of ``broadcast_share`` locally. A context's
    omitted occurrences then total less than half that fraction of the corpus, so no common context
    is missed, and at most ``2 / broadcast_share`` contexts are collected per depth. At this stage
    their ``totals`` are lower bounds.
    """
    min_support = settings.broadcast_share / 2

    def emit_frequent_contexts(batches: Batches) -> Batches:
        for _, texts in chunks(batches, _COUNT_CHUNK_BYTES):
            tokens = tokenize_texts(texts)
            size = len(tokens.hashes)
            root = np.zeros(1, np.uint64)
            contexts_by_depth = find_frequent_contexts(
                tokens, settings.max_depth, min_support * size
            )
            for depth, (hashes, parents, n) in enumerate(
                [(root, root, [size]), *contexts_by_depth]
            ):
                key_columns = {
                    "context": hashes.view("i8"),
                    "parent": parents.view("i8"),
                }
                yield pa.record_batch(
                    {**key_columns, "depth": np.full(len(n), depth), "n": n}
                )

    partial_counts = map_batches(
        docs,
        emit_frequent_contexts,
        "context bigint, parent bigint, depth bigint, n bigint",
    )
    counts = partial_counts.groupBy("depth", "context", "parent").agg(
        *columns(n="sum(n)")
    )
    counts = materialise(
        counts.where(f"depth = 0 OR 2 * n >= {settings.min_count}"), "contexts"
    )
    n_tokens = counts.where("depth = 0").selectExpr("coalesce(sum(n), 0)").first()[0]
    contexts = (
        counts.where(f"depth > 0 AND n >= {min_support * n_tokens}")
        .toArrow()
        .sort_by("context")
    )
    hashes, parents, depths, totals = (
        np.insert(contexts[name].to_numpy(), ROOT, 0)
        for name in ("context", "parent", "depth", "n")
    )
    parents = pd.Index(hashes).get_indexer(parents)
    weights = np.zeros(len(hashes))
    tree = ContextTree(
        hashes.view("u8"), parents, depths, totals, weights, 0, settings.pseudo_count
    )
    return tree, n_tokens


def _count(
    tree: ContextTree, common_tokens: np.ndarray, num_shards: int, batches: Batches
) -> Batches:
    """Yield next-token counts sharded by token, spreading ``common_tokens`` over extra shards."""
    common_tokens = KeyIndex(common_tokens)
    for _, texts in chunks(batches, _COUNT_CHUNK_BYTES):
        tokens = tokenize_texts(texts)
        counts = count_pairs(tokens.hashes, tree.states(tokens))
        token = counts["token"]
        node = counts["node"].view(np.uint64)
        shard_ids = buckets(token, num_shards)
        common_rows = np.flatnonzero(common_tokens.find(token) >= 0)
        shard_ids[common_rows] = num_shards + buckets(
            hash_combine(node[common_rows], token[common_rows]), num_shards
        )
        yield COUNTS_CODEC.pack(shard_ids, counts)


def _sum_shards(
    model: SuffixTreeModel, compute_stats: Callable[[NextTokenCounts], np.ndarray]
) -> np.ndarray:
    """Sum the ``compute_stats`` matrix over all shards. Its size is bounded by the tree's."""
    tree = model.tree

    def sum_partition(batches: Batches) -> Batches:
        shards = (batch.slice(row, 1) for batch in batches for row in range(len(batch)))
        total = np.ravel(
            sum(
                compute_stats(NextTokenCounts.from_parcels(tree, shard))
                for shard in shards
            )
        )
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "value": 1.0 * total[total != 0]}
        )

    partial_sums = map_batches(model.counts, sum_partition, "cell bigint, value double")
    sums = partial_sums.groupBy("cell").agg(*columns(value="sum(value)")).toArrow()
    total = compute_stats(NextTokenCounts(tree, model.common)).astype(float)
    total.flat[sums["cell"].to_numpy()] += sums["value"].to_numpy()
    return total


def _fit_interpolation_weights(
    model: SuffixTreeModel, nodes: np.ndarray, settings: TreeSettings
) -> SuffixTreeModel:
    """Assign the best interpolation weight to each node that diverges enough from its parent."""
    gains = _sum_shards(model, lambda shard: shard.divergences(nodes))
    weights = model.tree.trust.copy()
    weights[nodes] = settings.trust(gains, model.tree.totals[nodes])
    return replace(model, tree=replace(model.tree, trust=weights))


def _sum_token_scores(
    token_counts: NextTokenCounts,
    lookups: dict[str, np.ndarray],
    doc_index: np.ndarray,
    num_docs: int,
) -> dict[str, np.ndarray]:
    is_known, base_probs, context_probs = token_counts.predict(
        lookups["node"], lookups["token"]
    )
    return {
        "n_known": np.bincount(doc_index, lookups["n"] * is_known, num_docs).astype(
            np.int64
        ),
        "base_score": np.bincount(
            doc_index, lookups["n"] * np.log10(base_probs), num_docs
        ).astype(float),
        "score": np.bincount(
            doc_index, lookups["n"] * np.log10(context_probs), num_docs
        ).astype(float),
    }


def _score_common_tokens(common_counts: NextTokenCounts, batches: Batches) -> Batches:
    """Yield each document's token count and the summed scores of its common tokens."""
    tree = common_counts.tree
    for doc_ids, texts in chunks(batches):
        tokens = tokenize_texts(texts)
        positions = np.flatnonzero(common_counts.holds(tokens.hashes))
        lookups = {
            "token": tokens.hashes[positions],
            "node": tree.states(tokens, positions),
            "n": 1,
        }
        sums = _sum_token_scores(
            common_counts, lookups, owners(tokens.sizes)[positions], len(texts)
        )
        yield pa.record_batch({"doc_id": doc_ids, "n_tokens": tokens.sizes, **sums})


def _emit_lookups(
    common_counts: NextTokenCounts, num_shards: int, num_replicas: int, batches: Batches
) -> Batches:
    """Count non-broadcast tokens by document and state, and route them to a shard replica."""
    tree = common_counts.tree
    node_bits = len(common_counts.tree.hashes).bit_length()
    for doc_ids, texts in chunks(batches, _COUNT_CHUNK_BYTES):
        tokens = tokenize_texts(texts)
        positions = np.flatnonzero(~common_counts.holds(tokens.hashes))
        token_codes, unique_tokens = factorize_keys(tokens.hashes[positions])
        doc_bits = len(texts).bit_length()
        states = tree.retained[tree.states(tokens, positions)]
        packed_keys = (
            token_codes << doc_bits | owners(tokens.sizes)[positions]
        ) << node_bits | states
        keys, n = np.unique(packed_keys, return_counts=True)
        doc_index = keys >> node_bits & (1 << doc_bits) - 1
        node = keys & (1 << node_bits) - 1
        token = unique_tokens[keys >> node_bits + doc_bits]
        doc_id = doc_ids.to_numpy()[doc_index]
        shard_ids = assign_salted_shard(
            buckets(token, num_shards), num_replicas, token, doc_id
        )
        yield _LOOKUPS_CODEC.pack(
            shard_ids, {"token": token, "node": node, "doc_id": doc_id, "n": n}
        )


def _score_lookups(
    token_counts: NextTokenCounts, lookups: dict[str, np.ndarray], num_shards: int
) -> pa.Table:
    """Compute one shard's partial scores per document, packed and resharded by document id."""
    doc_index, doc_ids = factorize_keys(lookups["doc_id"])
    partial_scores = {
        "doc_id": doc_ids,
        **_sum_token_scores(token_counts, lookups, doc_index, len(doc_ids)),
    }
    return pa.table(
        _PARTIAL_SCORES_CODEC.pack(
            buckets(mix64(doc_ids.view(np.uint64)), num_shards), partial_scores
        )
    )


def _sum_partial_scores(packed_scores: pa.Table) -> pa.Table:
    partial_scores = _PARTIAL_SCORES_CODEC.unpack(packed_scores)
    doc_index, doc_ids = factorize_keys(partial_scores.pop("doc_id"))
    sums = {
        name: np.bincount(doc_index, values) for name, values in partial_scores.items()
    }
    counts = {
        "n_tokens": np.zeros_like(doc_ids),
        "n_known": sums.pop("n_known").astype(np.int64),
    }
    return pa.table({"doc_id": doc_ids, **counts, **sums})
