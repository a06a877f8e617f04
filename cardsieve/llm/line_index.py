"""Incremental, reversible line deduplication using cuckoo filters backed by exact reference counts."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from cardsieve.llm.cuckoo import CuckooFilter
from cardsieve.llm.frames import (
    digest,
    join_lookup,
    packed,
    get_shuffle_partitions,
    stored_result,
    unpack_rows,
    text_or_empty,
)
from cardsieve.llm.line_quality import remove_lines
from cardsieve.llm.words import pieces, runs
from cardsieve.operators.joins import broadcast_if_small, join_on
from cardsieve.operators.keyed import last_per_key, union_all
from cardsieve.scratch import materialize
from cardsieve.storage import Location, write_parquet

TABLES = {
    "references": {"key": "binary", "doc_id": "long", "held": "boolean"},
    "counts": {"key": "binary", "documents": "long", "keeper": "long"},
    "filters": {
        "shard": "long",
        "room": "long",
        "buckets": "binary",
        "stash": "array<long>",
    },
}
# For each layered table: its primary key and the predicate that distinguishes live rows from tombstones.
LAYERED = {
    "references": (["key", "doc_id"], "held"),
    "counts": (["key"], "documents > 0"),
}
SETTINGS = ("shards", "min_chars", "min_documents", "repeated_keys")

# Limit on the average number of keys per filter. Keys are hash-partitioned, so this bounds task memory.
SHARD_KEYS = 1 << 20


@dataclass(frozen=True)
class LineIndex:
    """An immutable inverted index from lines to documents. Each update returns a new index.

    A line's key is its 128-bit digest after trimming ASCII whitespace and lowercasing ASCII
    letters; lines shorter than `min_chars` code points are not indexed. `references` has one row
    per key and document. `counts` has each key's document count and its `keeper`, the largest
    `doc_id`, which retains the line. `filters` contain the keys found in at least `min_documents`
    documents: a key is added when it reaches that threshold and removed when it falls below. Texts
    are never modified in place, so deleting a document restores the lines that were dropped from
    other documents because of it.

    An update writes only the affected references and counts, as a delta in `layers` whose rows
    override those of earlier layers. The first layers are loaded from the `saved_in` directories.

    Rows with the same `doc_id` form one document, and a null ID sorts before all others.
    Reinserting a document or deleting an unknown one is a no-op.
    """

    layers: dict[str, tuple[DataFrame, ...]]
    filters: DataFrame
    shards: int
    min_chars: int
    min_documents: int
    repeated_keys: int = 0
    saved_in: tuple[str, ...] = ()

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        shards: int | None = None,
        min_chars: int = 20,
        min_documents: int = 3,
    ) -> LineIndex:
        """Create an empty index, by default with four shards per shuffle partition. It reshards as it grows."""
        shards = shards or 4 * get_shuffle_partitions(spark)
        return cls(
            dict.fromkeys(LAYERED, ()),
            _create_empty_table(spark, "filters"),
            shards,
            min_chars,
            min_documents,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LineIndex:
        settings = json.loads(Location(spark, f"{folder}/settings.json").read_bytes())
        layer_dirs = (*settings.pop("builds_on"), Location(spark, folder).qualified)
        layers = {
            name: tuple(spark.read.parquet(f"{path}/{name}") for path in layer_dirs)
            for name in LAYERED
        }
        return cls(
            layers,
            spark.read.parquet(f"{folder}/filters"),
            saved_in=layer_dirs,
            **settings,
        )

    def save(self, folder: str, whole: bool = False) -> None:
        """Write the filters and all changes since loading to a new directory.

        The output depends on the directories the index was loaded from, unless `whole` is set, which
        compacts all layers into a full snapshot. Settings are written last so that a partially
        written index cannot be loaded.
        """
        base_dirs = () if whole else self.saved_in
        unsaved = replace(
            self,
            layers={
                name: layers[len(base_dirs) :] for name, layers in self.layers.items()
            },
        )
        for name in LAYERED:
            write_parquet(
                unsaved._current(name, where="true" if base_dirs else None),
                f"{folder}/{name}",
            )
        write_parquet(self.filters, f"{folder}/filters")
        settings = json.dumps(
            {name: getattr(self, name) for name in SETTINGS} | {"builds_on": base_dirs}
        )
        Location(self.filters.sparkSession, f"{folder}/settings.json").publish(settings)

    @property
    def references(self) -> DataFrame:
        return self._current("references").drop("held")

    @property
    def counts(self) -> DataFrame:
        return self._current("counts")

    def insert(self, docs: DataFrame) -> LineIndex:
        """Return a new index that includes `docs`, without rescanning previously indexed texts."""
        lines = self._lines(
            docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        )
        new_refs = materialize(
            lines.selectExpr("key", "doc_id", "true AS held").subtract(
                self._references_of(docs)
            )
        )
        increments = new_refs.selectExpr(
            "key", "1L AS documents", "doc_id AS keeper", "0L AS before"
        )
        counts = (
            self._counts_of(new_refs.select("key").distinct())
            .withColumn("before", col("documents"))
            .unionByName(increments)
            .groupBy("key")
            .agg(
                *(F.sum(name).alias(name) for name in ("documents", "before")),
                F.max("keeper").alias("keeper"),
            )
        )
        return self._with_layer("references", new_refs)._with_counts(counts)

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Return a new index without the given `doc_id`s, as if they had never been inserted.

        References from other documents are only needed for lines whose `keeper` is deleted.
        """
        tombstones = materialize(
            self._references_of(doc_ids).withColumn("held", lit(False))
        )
        index = self._with_layer("references", tombstones)
        decrements = tombstones.groupBy("key").agg(
            F.count("*").alias("lost"), F.max("doc_id").alias("last_lost")
        )
        affected = materialize(
            self._counts_of(decrements.select("key")).join(decrements, "key")
        )
        orphaned_keys = affected.where(
            "keeper <=> last_lost AND documents > lost"
        ).select("key")
        live_refs = index._current(
            "references", lambda df: join_lookup(df, orphaned_keys, "key", "doc_id")
        )
        counts = affected.join(
            live_refs.groupBy("key").agg(F.max("doc_id").alias("heir")), "key", "left"
        ).selectExpr(
            "key",
            "documents - lost AS documents",
            "documents AS before",
            "if(keeper <=> last_lost, heir, keeper) AS keeper",
        )
        return index._with_counts(counts)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove lines indexed as duplicates from every document except their `keeper`.

        Adds `n_lines` (the original line count) and `n_dropped`. Null or empty text counts as one empty line.
        """
        row_key = digest("doc_id", text_or_empty())
        removals = _find_lines_to_drop(
            docs.select(
                row_key.alias("row_key"), "doc_id", text_or_empty().alias("text")
            ),
            self,
        )
        joined = packed(docs, row_key=row_key).join(
            broadcast_if_small(removals), "row_key", "left"
        )
        text = coalesce("row.text", lit(""))
        return unpack_rows(
            joined,
            text=remove_lines(text, col("places")),
            n_lines=(
                octet_length(text) - octet_length(F.replace(text, lit("\n"))) + 1
            ).cast("long"),
            n_dropped=coalesce(array_size("places"), lit(0)).cast("long"),
        )

    def probe(self, keys: DataFrame) -> DataFrame:
        """Return the `key`s that match the cuckoo filters. Each shard's filter sorts first so keys can be streamed."""
        return (
            self._placed(keys)
            .unionByName(self.filters.drop("room"), allowMissingColumns=True)
            .repartition("shard")
            .sortWithinPartitions("shard", col("buckets").isNull())
            .mapInArrow(_probe_cuckoo_filters, "key binary")
        )

    def _lines(self, docs: DataFrame) -> DataFrame:
        """Return one row per indexable line, replacing `text` with the line's position (`place`) and `key`."""
        schema = docs.drop("text").schema.add("place", "integer").add("key", "binary")
        return docs.mapInArrow(
            partial(_extract_line_keys, min_chars=self.min_chars), schema
        )

    def _current(
        self,
        table_name: str,
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
        where: str | None = None,
    ) -> DataFrame:
        """Return the latest rows of a layered table that match `where`, by default all except tombstones.

        `prefilter` selects rows by primary key before the shuffle that merges the layers.
        """
        key_cols, is_live = LAYERED[table_name]
        base, *deltas = self.layers[table_name] or [
            _create_empty_table(self.filters.sparkSession, table_name)
        ]
        # The base layer overrides nothing, so the predicate can be pushed down to its files.
        base = base.where(where or is_live)
        if not deltas:
            return prefilter(base)
        all_layers = union_all(
            layer.withColumn("layer", lit(i)) for i, layer in enumerate([base, *deltas])
        )
        return (
            last_per_key(prefilter(all_layers), key_cols, ["layer"])
            .drop("layer")
            .where(where or is_live)
        )

    def _references_of(self, docs: DataFrame) -> DataFrame:
        doc_ids = broadcast_if_small(docs.select("doc_id").distinct())
        return self._current(
            "references",
            lambda df: join_on(df, doc_ids, ["doc_id"], "left_semi", match_nulls=True),
        )

    def _counts_of(self, keys: DataFrame, where: str | None = None) -> DataFrame:
        return self._current(
            "counts",
            lambda df: df.join(broadcast_if_small(keys), "key", "left_semi"),
            where,
        )

    def _is_repeated(self, count: str = "documents") -> str:
        return f"{count} >= {self.min_documents}"

    def _placed(self, keys: DataFrame) -> DataFrame:
        return keys.withColumns(
            {
                "shard": pmod(F.hash("key"), self.shards).cast("long"),
                "hashed": xxhash64("key"),
            }
        )

    def _with_layer(self, name: str, stored: DataFrame) -> LineIndex:
        return replace(
            self,
            layers=self.layers
            | {name: (*self.layers[name], stored.select(*TABLES[name]))},
        )

    def _with_counts(self, counts: DataFrame) -> LineIndex:
        """Upsert the changed counts and update the filters, resharding if there are too many keys per shard."""
        counts = materialize(counts)
        changed_keys = counts.where(
            expr(self._is_repeated()) != expr(self._is_repeated("before"))
        ).drop("before")
        repeated_keys = self.repeated_keys + changed_keys.agg(self._growth()).first()[0]
        index = replace(self._with_layer("counts", counts), repeated_keys=repeated_keys)
        if repeated_keys > self.shards * SHARD_KEYS:
            index = replace(
                index,
                shards=2 * repeated_keys // SHARD_KEYS,
                filters=self.filters.limit(0),
            )
            changed_keys = index._current("counts", where=self._is_repeated())
        return index._with_filters(changed_keys)

    def _growth(self) -> Column:
        """Aggregate keys that crossed the `min_documents` threshold into the net change in repeated keys."""
        return expr(f"2 * count_if({self._is_repeated()}) - count(*) AS growth")

    def _with_filters(self, changed_keys: DataFrame) -> LineIndex:
        """Add or remove keys that crossed the threshold, rebuilding any filter that would exceed its capacity."""
        changed_keys = self._placed(changed_keys)
        shard_growth = (
            changed_keys.groupBy("shard")
            .agg(self._growth())
            .join(self.filters, "shard", "left")
        )
        full_shards = broadcast_if_small(
            materialize(shard_growth.where("growth > nvl(room, 0)").select("shard"))
        )
        rebuild_keys = self._current(
            "counts",
            lambda df: self._placed(df).join(full_shards, "shard", "left_semi"),
            self._is_repeated(),
        )
        changes = changed_keys.join(full_shards, "shard", "left_anti").unionByName(
            rebuild_keys
        )
        filters = (
            self.filters.join(full_shards, "shard", "left_anti")
            .groupBy("shard")
            .cogroup(
                changes.selectExpr(
                    "shard", "hashed", f"{self._is_repeated()} AS repeated"
                ).groupBy("shard")
            )
            .applyInArrow(_update_filter, self.filters.schema)
        )
        return replace(self, filters=materialize(filters))


@stored_result
def _find_lines_to_drop(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Return the line positions (`places`) to drop per `row_key`. Exact counts eliminate filter false positives."""
    lines = materialize(index._lines(docs))
    candidate_keys = index.probe(lines.select("key").distinct())
    repeated_counts = index._counts_of(candidate_keys, index._is_repeated())
    return (
        join_lookup(lines, repeated_counts.select("key", "keeper"), "key", "row_key")
        .where("NOT doc_id <=> keeper")
        .groupBy("row_key")
        .agg(collect_set("place").alias("places"))
    )


def _create_empty_table(spark: SparkSession, table: str) -> DataFrame:
    return (
        spark.range(1)
        .select(
            *(
                lit(None).cast(dtype).alias(name)
                for name, dtype in TABLES[table].items()
            )
        )
        .limit(0)
    )


def _extract_line_keys(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    for docs in pieces(batches, 4 << 20):
        row_indices, positions, keys = [], [], []
        for row_index, text in enumerate(docs["text"].cast(pa.binary()).to_pylist()):
            for position, line in enumerate(text.lower().split(b"\n")):
                line = line.strip()
                if (
                    len(line) >= 4 * min_chars
                    or len(line.decode(errors="replace")) >= min_chars
                ):
                    row_indices.append(row_index)
                    positions.append(position)
                    keys.append(blake2b(line, digest_size=16).digest())
        yield (
            docs.drop_columns("text")
            .take(pa.array(row_indices, pa.int32()))
            .append_column("place", pa.array(positions, pa.int32()))
            .append_column("key", pa.array(keys, pa.binary()))
        )


def _update_filter(stored: pa.Table, changes: pa.Table) -> pa.Table:
    if not len(changes):
        return stored
    if len(stored):
        cuckoo_filter = CuckooFilter(
            stored["buckets"][0].as_py(), stored["stash"][0].as_py()
        )
    else:
        cuckoo_filter = CuckooFilter.with_room_for(2 * len(changes))
    for batch in changes.sort_by(
        [("repeated", "ascending"), ("hashed", "ascending")]
    ).to_batches(1 << 16):
        for key_hash, is_repeated in zip(
            batch["hashed"].to_pylist(), batch["repeated"].to_pylist()
        ):
            (cuckoo_filter.add if is_repeated else cuckoo_filter.remove)(key_hash)
    return pa.table(
        {
            "shard": changes["shard"][:1],
            "room": [cuckoo_filter.room],
            "buckets": [cuckoo_filter.buckets.tobytes()],
            "stash": pa.array([cuckoo_filter.stash], pa.list_(pa.int64())),
        }
    )


def _probe_cuckoo_filters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shard = cuckoo_filter = None
    for batch in runs(batches, "shard"):
        if batch["buckets"][0].is_valid:
            shard = batch["shard"][0].as_py()
            cuckoo_filter = CuckooFilter(
                batch["buckets"][0].as_py(), batch["stash"][0].as_py()
            )
            batch = batch[1:]
        elif batch["shard"][0].as_py() != shard:
            continue
        yield batch.select(["key"]).filter(
            pa.array(cuckoo_filter.contains(batch["hashed"].to_numpy()))
        )
