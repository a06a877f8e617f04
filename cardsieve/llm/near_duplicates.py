"""Near-duplicate clustering using weighted MinHash over TF-IDF shingles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    least,
    struct,
)

from cardsieve.llm.copies import text_catalog, text_digest
from cardsieve.llm.frames import (
    digest,
    join_lookup,
    packed,
    pack_and_join,
    stored_result,
    unpack_rows,
)
from cardsieve.llm.shingle_weights import WeightedSets, map_weighted_sets
from cardsieve.llm.weighted_sampling import WeightedSampler
from cardsieve.llm.words import to_binary_array, counts_to_offsets
from cardsieve.operators.graph import connected_components
from cardsieve.operators.joins import broadcast_if_small
from cardsieve.scratch import materialize

# Weight sums have floating-point error, so accept similarities this far below the threshold.
_TOLERANCE = 1e-9

_SKETCH = "text_id long, total double, shared double, bands array<long>, shingles binary, weights binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Texts match if their weighted Jaccard similarity is at least `threshold`.

    With the defaults, a pair at the threshold collides in at least one band with probability 0.9996.
    """

    threshold: float = 0.8
    shingle: int = 5
    bands: int = 20
    band_samples: int = 5
    seed: int = 0


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Label each row with `class_id`, the minimum `doc_id` in its cluster of transitive matches.

    Also adds `class_size`, the cluster's row count, and `is_duplicate`, which is false for the
    cluster's canonical document. Word comparison ignores ASCII punctuation and ASCII case, and
    exact duplicates count once toward document frequencies.

    Identical texts always share a cluster, with null treated as empty. A text with no words only
    matches its exact duplicates. A null ID is canonical only if the cluster has no other ID.
    Duplicate rows get identical results.
    """
    return unpack_rows(
        pack_and_join(
            docs, _build_clusters(docs, config), "digest", digest=text_digest()
        ),
        class_id=col("class_id"),
        class_size=col("class_size"),
        is_duplicate=expr("NOT (leads AND doc_id <=> class_id)"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one row per cluster: its canonical document, unchanged."""
    canonical_keys = (
        _build_clusters(docs, config)
        .where("leads")
        .select(digest("class_id", F.hex("digest")).alias("key"))
    )
    rows = packed(docs, key=digest("doc_id", F.hex(text_digest()))).dropDuplicates(
        ["key"]
    )
    return unpack_rows(
        rows.join(broadcast_if_small(materialize(canonical_keys)), "key", "left_semi")
    )


@stored_result
def _build_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each text's `digest`, `class_id`, `class_size` and `leads` (true for the canonical text)."""
    catalog = text_catalog(docs)
    sampler = WeightedSampler(config.bands * config.band_samples, config.seed)
    sketch_fn = partial(
        _build_sketches, sampler=sampler, bands=config.bands, threshold=config.threshold
    )
    sketches = map_weighted_sets(docs, catalog, config.shingle, sketch_fn, _SKETCH)
    texts = materialize(
        _with_components(
            catalog, _find_components(sketches, config.threshold - _TOLERANCE)
        )
    )
    clusters = texts.groupBy("component").agg(
        F.min("first_id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    return join_lookup(texts, clusters, "component", "text_id").selectExpr(
        "digest", "class_id", "class_size", "text_id = component AS leads"
    )


def _build_sketches(
    sets: WeightedSets, sampler: WeightedSampler, bands: int, threshold: float
) -> pa.RecordBatch:
    """Compute the LSH band keys and shared shingles (rarest first) of each text that could match.

    The fraction of a text's weight shared with other texts is an upper bound on its similarity.
    Shingles unique to one text never appear in an intersection, so they only count toward `total`.
    """
    sizes = np.diff(sets.bounds)
    text_indices = np.repeat(np.arange(len(sizes)), sizes)
    is_shared = sets.frequencies > 1
    total_weight = np.bincount(text_indices, sets.weights, len(sizes)).astype(float)
    shared_weight = np.bincount(
        text_indices, sets.weights * is_shared, len(sizes)
    ).astype(float)
    is_candidate = (sizes > 0) & (
        shared_weight >= (threshold - _TOLERANCE) * total_weight
    )

    entries = np.flatnonzero(is_candidate[text_indices])
    signatures = sampler.signatures(
        sets.shingles[entries],
        sets.weights[entries],
        counts_to_offsets(sizes[is_candidate]),
    )
    band_keys = (
        signatures.reshape(len(signatures), bands, signatures.shape[1] // bands)
        .sum(2)
        .view(np.int64)
    )

    entries = entries[is_shared[entries]]
    entries = entries[np.lexsort((sets.frequencies[entries], text_indices[entries]))]
    offsets = counts_to_offsets(
        np.bincount(text_indices[entries], minlength=len(sizes))[is_candidate]
    )
    return pa.record_batch(
        {
            "text_id": sets.text_ids[is_candidate],
            "total": total_weight[is_candidate],
            "shared": shared_weight[is_candidate],
            "bands": pa.ListArray.from_arrays(
                bands * np.arange(len(band_keys) + 1), band_keys.ravel()
            ),
            "shingles": to_binary_array(sets.shingles[entries], offsets),
            "weights": to_binary_array(sets.weights[entries], offsets),
        }
    )


def _find_components(sketches: DataFrame, threshold: float) -> DataFrame:
    """Find connected components of similar texts that share an LSH bucket, without an all-pairs join.

    Each bucket member is first compared with the pivot, the member with the highest fraction of
    shared weight. This resolves a group of duplicates of any size. Members of buckets that still
    span multiple components then go through an exact similarity join, so no edge between them is missed.
    """
    members = sketches.select(
        "text_id", "total", "shared", explode("bands").alias("band")
    )
    pivot_order = struct(expr("-shared / total"), "text_id", "total", "shared")
    buckets = members.groupBy("band").agg(
        F.min(pivot_order).alias("pivot"), count("*").alias("members")
    )
    max_overlap = least("shared", "pivot.shared")
    pivot_pairs = (
        join_lookup(
            members, buckets.where("members > 1").drop("members"), "band", "text_id"
        )
        .where(col("text_id") != col("pivot.text_id"))
        .where(
            max_overlap >= threshold * (col("total") + col("pivot.total") - max_overlap)
        )
        .selectExpr("text_id AS a", "pivot.text_id AS b")
    )
    components = materialize(
        connected_components(
            _similar(materialize(pivot_pairs.distinct()), sketches, threshold)
        )
    )

    members = materialize(
        _with_components(members.select("text_id", "band"), components)
    )
    mixed_buckets = (
        members.groupBy("band")
        .agg(expr("min(component) < max(component) AS mixed"))
        .where("mixed")
    )
    unresolved = (
        join_lookup(members, mixed_buckets, "band", "text_id")
        .select("text_id", "component")
        .distinct()
    )
    pairs = materialize(
        _find_prefix_candidates(
            sketches.drop("bands").join(unresolved, "text_id"), threshold
        )
    )
    if (
        pairs.isEmpty()
        or (edges := materialize(_similar(pairs, sketches, threshold))).isEmpty()
    ):
        return components
    return connected_components(
        edges.unionByName(components.selectExpr("node AS a", "component AS b"))
    )


def _with_components(texts: DataFrame, components: DataFrame) -> DataFrame:
    joined = texts.join(
        components.withColumnRenamed("node", "text_id"), "text_id", "left"
    )
    return joined.withColumn("component", coalesce("component", "text_id"))


def _find_prefix_candidates(sketches: DataFrame, threshold: float) -> DataFrame:
    """Find candidate pairs across components by prefix filtering on their rarest shingles.

    Starting at their rarest common shingle, both texts must have enough remaining weight to reach
    the overlap the threshold requires. The lower-weight text must therefore have enough to match a
    text of equal weight, which prunes texts that only share a template. The remaining candidates
    are checked against per-component bounds before being joined to individual members.
    """
    schema = "text_id long, component long, total double, prefix array<struct<shingle long, rest double>>"
    prefixes = sketches.mapInArrow(
        partial(_extract_prefixes, threshold=threshold), schema
    )
    prefixes = materialize(
        prefixes.select("text_id", "component", "total", inline("prefix"))
    )
    overlap_ratio = threshold / (1 + threshold)
    can_match = least("rest", "other_rest") >= overlap_ratio * (
        col("total") + col("other_total")
    )

    prefix_index = prefixes.where(
        col("rest") >= 2 * overlap_ratio * col("total")
    ).selectExpr(
        "struct(shingle, component) AS holder",
        "text_id AS other",
        "rest AS other_rest",
        "total AS other_total",
    )
    component_bounds = prefix_index.groupBy("holder", "holder.shingle").agg(
        F.max("other_rest").alias("other_rest"),
        F.min("other_total").alias("other_total"),
    )
    probes = join_lookup(prefixes, component_bounds, "shingle", "text_id").where(
        expr("component != holder.component") & can_match
    )
    return (
        join_lookup(
            prefix_index,
            probes.select("text_id", "total", "rest", "holder"),
            "holder",
            "other",
        )
        .where(can_match)
        .selectExpr("greatest(text_id, other) AS a", "least(text_id, other) AS b")
        .distinct()
    )


def _extract_prefixes(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles, suffix_weights = [], []
        for shingle_bytes, weights, total_weight in zip(
            batch["shingles"], batch["weights"], batch["total"].to_pylist()
        ):
            remaining = np.cumsum(np.frombuffer(weights.as_py())[::-1])[::-1]
            suffix_weights.append(remaining[remaining >= threshold * total_weight])
            shingles.append(
                np.frombuffer(
                    shingle_bytes.as_buffer(), np.int64, len(suffix_weights[-1])
                )
            )
        entries = pa.StructArray.from_arrays(
            [np.concatenate(shingles), np.concatenate(suffix_weights)],
            ["shingle", "rest"],
        )
        prefix = pa.ListArray.from_arrays(
            counts_to_offsets([len(remaining) for remaining in suffix_weights]), entries
        )
        yield batch.select(["text_id", "component", "total"]).append_column(
            "prefix", prefix
        )


def _similar(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs (`a`, `b`) whose exact weighted Jaccard similarity is at least `threshold`."""
    for side, other_side in ("ab", "ba"):
        columns = [
            f"{name} AS {side}_{name}" for name in ("total", "shingles", "weights")
        ]
        pairs = join_lookup(
            pairs,
            sketches.selectExpr(f"text_id AS {side}", *columns),
            side,
            other_side,
            stored=True,
        )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch)))
            yield batch.select(["a", "b"]).filter(
                pa.array(
                    [_weighted_jaccard(row) >= threshold for row in rows], pa.bool_()
                )
            )

    return pairs.mapInArrow(verify_pairs, "a long, b long")


def _weighted_jaccard(pair: dict) -> float:
    shingles = [np.frombuffer(pair[f"{side}_shingles"], np.int64) for side in "ab"]
    _, a_indices, b_indices = np.intersect1d(
        *shingles, assume_unique=True, return_indices=True
    )
    overlap = np.minimum(
        np.frombuffer(pair["a_weights"])[a_indices],
        np.frombuffer(pair["b_weights"])[b_indices],
    ).sum()
    return float(overlap / (pair["a_total"] + pair["b_total"] - overlap))
