"""Suffix tree contexts that are too numerous to broadcast, sharded by context.

A context's *branch* is its shortest suffix missing from the broadcast tree. A branch is co-located
with all its longer contexts in one shard, and is too rare to cause skew. For each next token, a
retained context stores its *lift*: the log10 ratio of its probability to its parent's. Adding the
lifts of all suffixes of a token's context to its broadcast-tree score gives its full-tree score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from footfall.functions.sql import columns
from footfall.llm.arrays import buckets, hash_combine, mix64, owners, run_starts
from footfall.llm.context_tree import (
    ContextTree,
    NextTokenCounts,
    iter_preceding_tokens,
    extend,
    compute_gains,
    tokenize_texts,
)
from footfall.llm.documents import CHUNK_BYTES, Batches, chunks, map_batches
from footfall.llm.key_tables import (
    KeyIndex,
    factorize_keys,
    find_representative_indices,
)
from footfall.llm.parcels import RecordCodec
from footfall.llm.sieve import BLOOM_FILTER_WORDS
from footfall.llm.words import HashLists
from footfall.plans.lineage import materialise, temporary_table

Records = dict[str, np.ndarray]
# Picks each context's interpolation weight from its gain per candidate weight and its total count.
InterpolationRule = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Contexts are split into parts by their last token. Only one part's shuffle is on disk at a time.
NUM_PARTS = 3

# ``above`` is the index of the same token's count in the parent context, or -1 for a branch.
_COUNTS_CODEC = RecordCodec(
    context="u8", depth="u2", node="u4", token="u8", n="i8", above="i4"
)
_REQUESTS_CODEC = RecordCodec(node="u4", token="u8", asker="u4", place="u4")
_RESPONSES_CODEC = RecordCodec(place="u4", full="f8", left_out="f8")
_LIFTS_CODEC = RecordCodec(context="u8", token="u8", lift="f8", unseen_lift="f8")
_LOOKUPS_CODEC = RecordCodec(context="u8", token="u8", doc_id="i8")
_PARTIAL_SCORES_CODEC = RecordCodec(doc_id="i8", score="f8")
_SHUFFLE_CHUNK_BYTES = 4 * CHUNK_BYTES
_NUM_BLOOM_MASKS = 1 << 12


@dataclass(frozen=True)
class ContextPart:
    """One of ``NUM_PARTS`` partitions of contexts up to ``depth`` tokens, with its shard count."""

    number: int
    depth: int
    shards: int

    @property
    def steps(self) -> RecordCodec:
        """The codec for a token followed by the preceding tokens that its node does not cover."""
        return RecordCodec(node="u4", words=("u8", (self.depth + 1,)))

    def locate(
        self, tree: ContextTree, tokens: HashLists
    ) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
        """Find this part's tokens that have a branch.

        Return their positions, preceding tokens, nodes and shards.
        """
        positions = np.flatnonzero(
            np.roll(buckets(tokens.hashes, NUM_PARTS) == self.number, 1)
        )
        nodes, branches = tree.descend(tokens, positions, self.depth)
        rare = np.flatnonzero(tree.depths[nodes] < self.depth)
        positions = positions[rare]
        shards = buckets(mix64(branches[rare]), self.shards)
        return (
            positions,
            list(iter_preceding_tokens(tokens, positions, self.depth)),
            nodes[rare],
            shards,
        )


@dataclass(frozen=True)
class RareContexts:
    """The ``size`` retained contexts of one part, with the lifts of all their next tokens."""

    part: ContextPart
    lifts: DataFrame
    size: int

    def score(self, docs: DataFrame, tree: Broadcast, num_replicas: int) -> DataFrame:
        """Return the ``score`` these contexts add to each ``doc_id`` that contains any of them."""
        part = self.part
        bloom = docs.sparkSession.sparkContext.broadcast(self._bloom_filter())

        def emit_lookups(batches: Batches) -> Batches:
            return _emit_lookups(part, tree.value, bloom.value, num_replicas, batches)

        def score_shard(lookups: pa.Table, lifts: pa.Table) -> pa.Table:
            return _score_lookups(
                _LOOKUPS_CODEC.unpack(lookups),
                _LIFTS_CODEC.unpack(lifts),
                part.shards * num_replicas,
            )

        def sum_scores(packed: pa.Table) -> pa.Table:
            return pa.table(_sum_by_document(**_PARTIAL_SCORES_CODEC.unpack(packed)))

        replica_expr = f"explode(sequence(shard * {num_replicas}, (shard + 1) * {num_replicas} - 1)) AS shard"
        scores = (
            map_batches(docs, emit_lookups, _LOOKUPS_CODEC.schema)
            .groupBy("shard")
            .cogroup(
                self.lifts.selectExpr(replica_expr, "* EXCEPT (shard)").groupBy("shard")
            )
            .applyInArrow(score_shard, _PARTIAL_SCORES_CODEC.schema)
            .groupBy("shard")
            .applyInArrow(sum_scores, "doc_id bigint, score double")
        )
        scores = materialise(scores, "lifted")
        bloom.destroy()
        return scores

    def _bloom_filter(self) -> np.ndarray:
        """Build a Bloom filter of all retained contexts.

        It is only an optimisation to skip lookups; a saturated filter passes every context.
        """
        num_words = min(BLOOM_FILTER_WORDS, self.size // 4 + 1)

        def emit_masks(batches: Batches) -> Batches:
            for contexts in _iter_retained_contexts(batches):
                word_idx, bits = _bloom_filter_bits(contexts, num_words)
                yield pa.record_batch({"word": word_idx, "bits": bits.view(np.int64)})

        masks = map_batches(
            self.lifts.select("context"), emit_masks, "word bigint, bits bigint"
        )
        masks = masks.groupBy("word").agg(*columns(bits="bit_or(bits)")).toArrow()
        bloom = np.zeros(num_words, np.int64)
        bloom[masks["word"].to_numpy()] = masks["bits"].to_numpy()
        return bloom.view(np.uint64)


def fit_rare_contexts(
    docs: DataFrame,
    part: ContextPart,
    common_counts: Broadcast,
    next_token_counts: DataFrame,
    num_token_shards: int,
    min_count: int,
    rule: InterpolationRule,
) -> RareContexts:
    """Evaluate each context of ``part`` seen at least ``min_count`` times that is not in the tree.

    Branches inherit the fitted tree's probabilities from ``common_counts``, a broadcast
    :class:`NextTokenCounts`, and from the sharded ``next_token_counts`` for all other tokens.
    """

    def emit_branch_counts(batches: Batches) -> Batches:
        return _emit_branch_counts(part, common_counts.value.tree, batches)

    def count_shard(packed: pa.Table) -> pa.Table:
        counts = _count(
            common_counts.value.tree, min_count, **part.steps.unpack(packed)
        )
        return _pack_for_same_shard(packed, _COUNTS_CODEC, counts)

    def look_up_probabilities(
        packed_requests: pa.Table, packed_counts: pa.Table
    ) -> pa.Table:
        requests = _REQUESTS_CODEC.unpack(packed_requests)
        shard_counts = NextTokenCounts.from_parcels(
            common_counts.value.tree, packed_counts
        )
        probs = _predict_inherited_probabilities(
            shard_counts, requests["node"], requests["token"]
        )
        return pa.table(
            _RESPONSES_CODEC.pack(
                requests["asker"], {"place": requests["place"], **probs}
            )
        )

    def compute_shard_lifts(packed_counts: pa.Table, responses: pa.Table) -> pa.Table:
        counts = _COUNTS_CODEC.unpack(packed_counts)
        inherited = _resolve_tree_probabilities(
            counts, common_counts.value, _RESPONSES_CODEC.unpack(responses)
        )
        return _pack_for_same_shard(
            packed_counts, _LIFTS_CODEC, _compute_lifts(counts, rule, **inherited)
        )

    occurrences = map_batches(docs, emit_branch_counts, part.steps.schema)
    branches = occurrences.groupBy("shard").applyInArrow(
        count_shard, _COUNTS_CODEC.schema
    )
    with temporary_table(branches, "branches") as branch_counts:
        responses = (
            map_batches(
                branch_counts,
                partial(_emit_probability_requests, common_counts, num_token_shards),
                _REQUESTS_CODEC.schema,
            )
            .groupBy("shard")
            .cogroup(next_token_counts.groupBy("shard"))
            .applyInArrow(look_up_probabilities, _RESPONSES_CODEC.schema)
        )
        cogrouped = branch_counts.groupBy("shard").cogroup(responses.groupBy("shard"))
        lifts = materialise(
            cogrouped.applyInArrow(compute_shard_lifts, _LIFTS_CODEC.schema), "lifts"
        )
    sizes = map_batches(lifts.select("context"), _count_retained_contexts, "n bigint")
    return RareContexts(part, lifts, sizes.selectExpr("coalesce(sum(n), 0)").first()[0])


def assign_salted_shard(
    shards: np.ndarray, num_replicas: int, token: np.ndarray, doc_id: np.ndarray
) -> np.ndarray:
    """Assign each (token, document) pair to one of its shard's ``num_replicas`` replicas."""
    if num_replicas == 1:
        return shards
    return shards * num_replicas + buckets(
        hash_combine(token, doc_id.view(np.uint64)), num_replicas
    )


def _emit_branch_counts(
    part: ContextPart, tree: ContextTree, batches: Batches
) -> Batches:
    """Emit every token whose context is missing from the tree, keyed by its branch's shard."""
    for _, texts in chunks(batches, _SHUFFLE_CHUNK_BYTES):
        tokens = tokenize_texts(texts)
        positions, preceding, nodes, shards = part.locate(tree, tokens)
        node_depths = tree.depths[nodes]
        unmatched_tokens = (
            hashes * (node_depths < depth) for depth, hashes in enumerate(preceding, 1)
        )
        words = np.column_stack([tokens.hashes[positions], *unmatched_tokens])
        yield part.steps.pack(shards, {"node": nodes, "words": words})


def _count(
    tree: ContextTree, min_count: int, node: np.ndarray, words: np.ndarray
) -> Records:
    """Count the next tokens of a shard's candidate contexts, ordered by depth and then context.

    If no next token of a context repeats, neither it nor a longer context can have any gain under
    leave-one-out evaluation, so such contexts are pruned.
    """
    node_depths = tree.depths.astype(np.uint16).take(node)
    tokens = words[:, 0].copy()
    active = np.zeros(0, np.int64)
    context = np.zeros(0, np.uint64)
    parent_idx = np.zeros(0, np.int32)
    levels, offset = [], 0
    for depth in range(1, words.shape[1]):
        branch_rows = np.flatnonzero(node_depths == depth - 1)
        active = np.append(active, branch_rows)
        parent_idx = np.append(parent_idx, np.full(len(branch_rows), -1, "i4"))
        context = extend(
            np.append(context, tree.hashes.take(node[branch_rows])),
            words[:, depth][active],
        )
        context_idx = find_representative_indices(context)
        frequent = np.flatnonzero(
            (np.bincount(context_idx) >= min_count).take(context_idx)
        )
        pair_idx = find_representative_indices(
            extend(context.take(frequent), tokens.take(active.take(frequent)))
        )
        n = np.bincount(pair_idx, minlength=len(pair_idx))
        context_idx = context_idx.take(frequent)
        has_repeat = np.zeros(len(active), bool)
        has_repeat[context_idx[n > 1]] = True
        retained = has_repeat.take(context_idx)
        pairs = np.flatnonzero(retained & (n > 0))
        pairs = np.sort(context_idx.take(pairs) << 32 | pairs) & 0xFFFFFFFF
        unique_idx = frequent.take(pairs)
        rows = active.take(unique_idx)
        depths = np.full(len(unique_idx), depth, np.uint16)
        level = {
            "context": context.take(unique_idx),
            "node": node.take(rows),
            "token": tokens.take(rows),
        }
        levels.append(
            {
                **level,
                "n": n.take(pairs),
                "depth": depths,
                "above": parent_idx.take(unique_idx),
            }
        )
        output_idx = np.empty(len(pair_idx), np.int32)
        output_idx[pairs] = np.arange(
            offset, offset := offset + len(pairs), dtype=np.int32
        )
        retained = np.flatnonzero(retained)
        still_active = frequent.take(retained)
        parent_idx = output_idx.take(pair_idx.take(retained))
        active = active.take(still_active)
        context = context.take(still_active)
    return {
        name: np.concatenate([level[name] for level in levels]) for name in levels[0]
    }


def _factorize_node_token_pairs(
    counts: Records,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each branch count's (node, token) pair index, then those pairs' nodes and tokens."""
    is_branch = counts["above"] < 0
    token_idx, tokens = factorize_keys(counts["token"][is_branch])
    pair_idx, pairs = factorize_keys(token_idx << 32 | counts["node"][is_branch])
    return pair_idx, pairs & 0xFFFFFFFF, tokens[pairs >> 32]


def _emit_probability_requests(
    common_counts: Broadcast, num_token_shards: int, batches: Batches
) -> Batches:
    """Emit a request for each (node, token) pair whose probability is only in the token's shard."""
    for packed in _iter_single_row_batches(batches):
        _, nodes, tokens = _factorize_node_token_pairs(_COUNTS_CODEC.unpack(packed))
        remote_idx = np.flatnonzero(~common_counts.value.holds(tokens))
        source_shard = np.full(len(remote_idx), packed["shard"][0].as_py())
        requests = {
            "node": nodes[remote_idx],
            "token": tokens[remote_idx],
            "asker": source_shard,
            "place": remote_idx,
        }
        yield _REQUESTS_CODEC.pack(
            buckets(tokens[remote_idx], num_token_shards), requests
        )


def _predict_inherited_probabilities(
    counts: NextTokenCounts, nodes: np.ndarray, tokens: np.ndarray
) -> Records:
    *_, full = counts.predict(nodes, tokens)
    return {"full": full, "left_out": counts.predict_left_out(nodes, tokens)}


def _resolve_tree_probabilities(
    counts: Records, common_counts: NextTokenCounts, responses: Records
) -> Records:
    """Return the tree's probabilities for the branch rows of ``counts``, and zero elsewhere."""
    pair_idx, nodes, tokens = _factorize_node_token_pairs(counts)
    is_local, probs = common_counts.holds(tokens), {}
    for name, local_probs in _predict_inherited_probabilities(
        common_counts, nodes[is_local], tokens[is_local]
    ).items():
        pair_probs, probs[name] = np.zeros(len(nodes)), np.zeros(len(counts["n"]))
        pair_probs[is_local], pair_probs[responses["place"]] = (
            local_probs,
            responses[name],
        )
        probs[name][counts["above"] < 0] = pair_probs[pair_idx]
    return probs


def _compute_lifts(
    counts: Records, rule: InterpolationRule, full: np.ndarray, left_out: np.ndarray
) -> Records:
    """Compute a shard's lifts by evaluating each context against its parent, shortest first."""
    weights = np.zeros(len(full))
    ratio = np.ones(len(full))
    for depth in np.unique(counts["depth"]):
        rows = np.flatnonzero(counts["depth"] == depth)
        parent_idx = np.where(counts["above"][rows] < 0, rows, counts["above"][rows])
        n = counts["n"][rows]
        starts = run_starts(counts["context"][rows])
        context_idx = owners(np.diff(starts, append=len(rows)))
        totals = np.add.reduceat(n, starts)
        empirical = (n - 1) / (totals[context_idx] - 1)
        inherited = left_out[parent_idx]
        weights[rows] = weight = rule(
            compute_gains(context_idx, n, empirical / inherited, len(totals)), totals
        )[context_idx]
        left_out[rows] = inherited + weight * (empirical - inherited)
        ratio[rows] = 1 - weight + weight * n / totals[context_idx] / full[parent_idx]
        full[rows] = full[parent_idx] * ratio[rows]
    retained = weights > 0
    lifts = {
        "lift": np.log10(ratio[retained]),
        "unseen_lift": np.log10(1 - weights[retained]),
    }
    return {
        "context": counts["context"][retained],
        "token": counts["token"][retained],
        **lifts,
    }


def _emit_lookups(
    part: ContextPart,
    tree: ContextTree,
    bloom: np.ndarray,
    num_replicas: int,
    batches: Batches,
) -> Batches:
    """Emit a lookup per token and context that passes the Bloom filter, keyed by salted shard."""
    for doc_ids, texts in chunks(batches, _SHUFFLE_CHUNK_BYTES):
        tokens = tokenize_texts(texts)
        positions, preceding, nodes, shards = part.locate(tree, tokens)
        context = np.zeros(len(positions), np.uint64)
        node_depths = tree.depths[nodes]
        candidates = []
        for depth, hashes in enumerate(preceding, 1):
            context = extend(context, hashes)
            word_idx, bits = _bloom_filter_bits(context, len(bloom))
            hits = np.flatnonzero(
                (node_depths < depth) & (bloom.take(word_idx) & bits == bits)
            )
            candidates.append((hits, context[hits]))
        rows, context = map(np.concatenate, zip(*candidates))
        sizes = np.diff(np.searchsorted(positions, tokens.bounds))
        token = tokens.hashes[positions[rows]]
        doc_id = np.repeat(doc_ids.to_numpy(), sizes)[rows]
        shard = assign_salted_shard(shards[rows], num_replicas, token, doc_id)
        yield _LOOKUPS_CODEC.pack(
            shard, {"context": context, "token": token, "doc_id": doc_id}
        )


def _score_lookups(lookups: Records, lifts: Records, num_shards: int) -> pa.Table:
    """Compute one shard's partial score for each document, packed by document shard."""
    starts = run_starts(lifts["context"])
    context_idx = KeyIndex(lifts["context"][starts]).find(lookups["context"])
    matched = np.flatnonzero(context_idx >= 0)
    pairs = KeyIndex(extend(lifts["context"], lifts["token"]))
    lift_idx = pairs.find(extend(lookups["context"], lookups["token"])[matched])
    score = np.where(
        lift_idx >= 0,
        lifts["lift"][lift_idx],
        lifts["unseen_lift"][starts[context_idx[matched]]],
    )
    sums = _sum_by_document(lookups["doc_id"][matched], score)
    return pa.table(
        _PARTIAL_SCORES_CODEC.pack(
            buckets(mix64(sums["doc_id"].view(np.uint64)), num_shards), sums
        )
    )


def _sum_by_document(doc_id: np.ndarray, score: np.ndarray) -> Records:
    doc_idx, doc_ids = factorize_keys(doc_id)
    return {"doc_id": doc_ids, "score": np.bincount(doc_idx, score).astype(float)}


def _bloom_filter_bits(
    contexts: np.ndarray, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's Bloom filter word index and its three-bit mask within that word."""
    return buckets(contexts, words), _build_bloom_masks().take(
        contexts.view(np.int64) & _NUM_BLOOM_MASKS - 1
    )


@cache
def _build_bloom_masks() -> np.ndarray:
    seeds = mix64(np.arange(1, _NUM_BLOOM_MASKS + 1, dtype=np.uint64))
    first, second, third = (
        np.uint64(1) << (seeds >> shift & 63) for shift in (0, 6, 12)
    )
    return first | second | third


def _iter_retained_contexts(batches: Batches) -> Iterator[np.ndarray]:
    for packed in _iter_single_row_batches(batches):
        contexts = RecordCodec(context="u8").unpack(packed)["context"]
        yield contexts[run_starts(contexts)]


def _count_retained_contexts(batches: Batches) -> Batches:
    yield pa.record_batch({"n": [sum(map(len, _iter_retained_contexts(batches)))]})


def _iter_single_row_batches(batches: Batches) -> Batches:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _pack_for_same_shard(
    packed: pa.Table, codec: RecordCodec, records: Records
) -> pa.Table:
    shard = np.full(len(records["context"]), packed["shard"][0].as_py())
    return pa.table(codec.pack(shard, records))
