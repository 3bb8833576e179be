"""Exact deduplication using sharded cuckoo filters of SHA-256 digests.

Only digests are shuffled to probe the filters. A miss guarantees that a text is new. A hit may be a false positive,
so only the texts that hit are compared in full with others that share their digest. ``DigestIndex`` persists the
indexed texts between incremental loads and supports deleting them.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.llm import documents
from tillstone.llm.cuckoo import CuckooFilter, FilterOverflowError
from tillstone.llm.exchange import with_possible_match
from tillstone.operators.frames import allow_skew_join_split
from tillstone.sources.scratch import materialize

DIGESTS_PER_SHARD = 200_000

_FILTERS_SCHEMA = "shard int, slots binary"
_CONTENT_SCHEMA = "doc_id long, text string, digest binary, shard int"


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group rows with identical text, keeping the largest ``doc_id``. See ``DigestIndex.resolve`` for the output."""
    spark = docs.sparkSession
    shards = max(
        docs.count() // DIGESTS_PER_SHARD, 8 * spark.sparkContext.defaultParallelism
    )
    return DigestIndex.empty(spark, shards).resolve(docs).drop("indexed")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row per distinct text, preserving all columns."""
    return documents.keep_rows_once(docs, find_exact_duplicates(docs))


@dataclass(frozen=True)
class DigestIndex:
    """Immutable sharded index of texts, with a cuckoo filter of digests per shard. Updates return a new index."""

    shards: int
    filters: DataFrame
    content: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, shards: int) -> "DigestIndex":
        """Create an empty index. Allow one shard for every ``DIGESTS_PER_SHARD`` expected texts."""
        empty_dfs = (
            spark.createDataFrame([], schema).limit(0)
            for schema in (_FILTERS_SCHEMA, _CONTENT_SCHEMA)
        )
        return cls(shards, *empty_dfs)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "DigestIndex":
        """Load the index that ``save`` wrote to ``location``."""
        filters = spark.read.schema(_FILTERS_SCHEMA).parquet(f"{location}/filters")
        content = spark.read.schema(_CONTENT_SCHEMA).parquet(f"{location}/content")
        return cls(
            spark.read.parquet(f"{location}/layout").first().shards, filters, content
        )

    def save(self, location: str) -> None:
        """Write the index to a new directory. The layout is written last, so a partial write cannot be loaded."""
        sorted_content = self.content.repartition("shard").sortWithinPartitions(
            "shard", "digest"
        )
        sorted_content.write.partitionBy("shard").parquet(f"{location}/content")
        self.filters.write.parquet(f"{location}/filters")
        layout = self.filters.sparkSession.range(1, numPartitions=1).select(
            F.lit(self.shards).alias("shards")
        )
        layout.write.parquet(f"{location}/layout")

    def resolve(self, docs: DataFrame) -> DataFrame:
        """Find the canonical document for each row's text: the indexed one, or else the largest id in ``docs``.

        Returns ``doc_id``, ``text_hash``, ``text_sha256``, ``keep_id``, ``group_size`` (rows of ``docs`` with the
        text), ``indexed`` (the text was already in the index) and ``kept``. Null text is treated as empty and a null
        id as the smallest. Rows with the same id and text get the same result.
        """
        hashed_docs = self._rows(docs)
        hits = materialize(self._hits(hashed_docs))
        masked_docs = materialize(_mask_non_candidate_texts(hashed_docs, hits))

        candidates = masked_docs.dropna(subset="text").select(
            "digest", "text", "doc_id", F.lit(False).alias("live")
        )
        stored = (
            self.content.join(hits, ["shard", "digest"], "left_semi")
            .drop("shard")
            .withColumn("live", F.lit(True))
        )
        canonical_doc = F.max(F.struct("live", "doc_id"))
        group_size = F.count_if(~F.col("live"))
        grouped_by_text = candidates.unionByName(stored).groupBy("digest", "text")
        groups = grouped_by_text.agg(
            canonical_doc.alias("holder"), group_size.alias("n")
        )

        keep_id = F.when(F.col("holder").isNull(), F.col("doc_id")).otherwise(
            F.col("holder.doc_id")
        )
        is_indexed = F.coalesce("holder.live", F.lit(False))
        return masked_docs.join(
            allow_skew_join_split(groups), ["digest", "text"], "left"
        ).select(
            "doc_id",
            "text_hash",
            F.lower(F.hex("digest")).alias("text_sha256"),
            keep_id.alias("keep_id"),
            F.coalesce("n", F.lit(1)).alias("group_size"),
            is_indexed.alias("indexed"),
            (~is_indexed & F.col("doc_id").eqNullSafe(keep_id)).alias("kept"),
        )

    def insert(self, docs: DataFrame) -> "DigestIndex":
        """Add the texts of ``docs`` to the index. Texts that are already indexed keep their existing ``doc_id``."""
        texts = docs.select(documents.doc_id(), documents.text())
        new_docs = materialize(
            self._rows(documents.keep_rows_once(texts, self.resolve(texts)))
        )
        return self._changed(
            self.content.unionByName(new_docs), new_docs, CuckooFilter.insert
        )

    def delete(self, docs: DataFrame) -> "DigestIndex":
        """Remove the texts of ``docs`` so that they count as new if seen again. Unindexed texts are ignored."""
        hashed_docs = self._rows(docs)
        join_keys = ["shard", "digest", "text"]
        deleted_docs = materialize(
            self.content.join(
                hashed_docs.select(*join_keys).distinct(), join_keys, "left_semi"
            )
        )
        return self._changed(
            self.content.join(deleted_docs, join_keys, "left_anti"),
            deleted_docs,
            CuckooFilter.delete,
        )

    def _rows(self, docs: DataFrame) -> DataFrame:
        hashed_docs = docs.select(documents.doc_id(), documents.text()).withColumn(
            "digest", _digest()
        )
        return hashed_docs.withColumn("shard", self._shard())

    def _shard(self) -> Column:
        return F.pmod(F.xxhash64("digest"), F.lit(self.shards)).cast("int")

    def _hits(self, df: DataFrame) -> DataFrame:
        probes = (
            df.select("digest")
            .mapInArrow(_limit_duplicate_digests, "digest binary")
            .withColumn("shard", self._shard())
        )
        cogrouped = probes.groupBy("shard").cogroup(self.filters.groupBy("shard"))
        return cogrouped.applyInArrow(_probe_filters, "digest binary").withColumn(
            "shard", self._shard()
        )

    def _changed(
        self, content: DataFrame, changed_docs: DataFrame, operation: Callable
    ) -> "DigestIndex":
        """Apply ``operation`` to the filters. Only shards that overflow are rebuilt from their stored digests."""

        def update_filter(key: tuple, digests: pa.Table, stored: pa.Table) -> pa.Table:
            shard_filter = _deserialize_filter(stored)
            try:
                for digest in digests["digest"].to_pylist():
                    operation(shard_filter, digest)
            except FilterOverflowError:
                return _make_filter_row(key, None)
            return _make_filter_row(key, bytes(shard_filter))

        def rebuild_filter(key: tuple, digests: pa.Table) -> pa.Table:
            return _make_filter_row(
                key, bytes(CuckooFilter.of(digests["digest"].to_pylist()))
            )

        cogrouped = (
            changed_docs.select("shard", "digest")
            .groupBy("shard")
            .cogroup(self.filters.groupBy("shard"))
        )
        updated = materialize(cogrouped.applyInArrow(update_filter, _FILTERS_SCHEMA))
        overflow_digests = content.select("shard", "digest").join(
            updated.filter(F.col("slots").isNull()), "shard", "left_semi"
        )
        filters = updated.dropna().unionByName(
            overflow_digests.groupBy("shard").applyInArrow(
                rebuild_filter, _FILTERS_SCHEMA
            )
        )
        return replace(self, filters=materialize(filters), content=content)


def _digest() -> Column:
    return F.unhex(F.sha2("text", 256))


def _mask_non_candidate_texts(df: DataFrame, hits: DataFrame) -> DataFrame:
    """Return all rows, with ``text`` set to null for filter misses, which need no comparison.

    ``hits`` grows with the corpus, so joining it requires a shuffle. Definite misses are masked before that shuffle.
    """

    def keep_text_if(condition: Column) -> Column:
        return F.when(condition, F.col("text")).alias("text")

    prefiltered = with_possible_match(df, hits, "digest", "may_hit")
    prefiltered = prefiltered.select(
        "doc_id", documents.text_hash(), "digest", keep_text_if(F.col("may_hit"))
    )
    joined = prefiltered.join(
        hits.select("digest", F.lit(True).alias("hit")), "digest", "left"
    )
    return joined.select("doc_id", "text_hash", "digest", keep_text_if(F.col("hit")))


def _limit_duplicate_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep at most two copies of each digest per batch to limit shard skew. Two are enough to register a hit."""
    for batch in batches:
        digests, counts = pc.value_counts(batch["digest"]).flatten()
        yield pa.record_batch(
            {
                "digest": pa.concat_arrays(
                    [digests, digests.filter(pc.greater(counts, 1))]
                )
            }
        )


def _probe_filters(offers: pa.Table, stored: pa.Table) -> pa.Table:
    """Return the digests that hit the shard's stored filter or a filter of the earlier digests in ``offers``."""
    stored_filter = _deserialize_filter(stored)
    seen_filter = CuckooFilter()
    inserted = []
    hits = set()
    for digest in offers["digest"].to_pylist():
        if digest in seen_filter or digest in stored_filter:
            hits.add(digest)
            continue
        inserted.append(digest)
        try:
            seen_filter.insert(digest)
        except FilterOverflowError:
            seen_filter = CuckooFilter.of(inserted)
    return pa.table({"digest": pa.array(list(hits), pa.binary())})


def _deserialize_filter(stored: pa.Table) -> CuckooFilter:
    return CuckooFilter(*stored["slots"].to_pylist())


def _make_filter_row(key: tuple, slots: bytes | None) -> pa.Table:
    return pa.table(
        {
            "shard": pa.array([key[0].as_py()], pa.int32()),
            "slots": pa.array([slots], pa.binary()),
        }
    )
