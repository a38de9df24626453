"""Helpers for streaming files into a store with exactly-once micro-batch commits."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from asknown.sources.tables import SCHEMAS
from asknown.storage.store import KEY_BUCKET, DraftRelease, TableLayout, Store

# Number of buckets for a new bucketed table. The count is fixed once the table is created.
KEY_BUCKETS_CONF = "spark.asknown.keyBuckets"
DEFAULT_BUCKETS = 16


@dataclass(frozen=True)
class BucketedTable:
    """A table hash-bucketed by ``key`` so that a small batch touches few files."""

    name: str
    key: str

    @property
    def _layout(self) -> TableLayout:
        return TableLayout(self.name, KEY_BUCKET, (self.key,))

    def append(self, draft: DraftRelease, df: DataFrame) -> None:
        draft.append(self._layout, self._bucketed(draft, df))

    def merge(self, draft: DraftRelease, df: DataFrame) -> None:
        """Upsert ``df`` by key, first bucketing the existing table if it is not yet bucketed."""
        if draft.has(self.name) and draft.partition_column(self.name) != KEY_BUCKET:
            draft.replace(self._layout, self._bucketed(draft, draft.read(self.name)))
        draft.merge(self._layout, self._bucketed(draft, df), [self.key])

    def read_buckets_of(self, draft: DraftRelease, df: DataFrame) -> DataFrame:
        """Read the buckets that the keys in ``df`` hash to. ``df`` must have the table's columns."""
        buckets = self._bucketed(draft, df).agg(
            collect_set(self._layout.partition_value)
        )
        return draft.read(self.name, buckets.first()[0], df.schema)

    def _bucketed(self, draft: DraftRelease, df: DataFrame) -> DataFrame:
        configured_buckets = int(
            draft.spark.conf.get(KEY_BUCKETS_CONF, str(DEFAULT_BUCKETS))
        )
        n_buckets = draft.marks.setdefault(f"buckets:{self.name}", configured_buckets)
        return df.withColumn(KEY_BUCKET, pmod(xxhash64(self.key), lit(n_buckets)))


def read_raw_stream(
    spark: SparkSession, folder: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Stream a raw table from the Parquet files arriving in ``folder`` or its subfolders."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    # By default, Spark skips files more than a week older than the latest file.
    reader = reader.option("maxFileAge", "36500d")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def publish_batches(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DraftRelease, DataFrame], None],
) -> DataStreamWriter:
    """Publish each micro-batch's writes and its batch ID atomically as one release.

    Spark replays the last batch after a crash, and the stored ID shows whether it has already been
    committed. The stream's checkpoint also lives in the store, so the two stay in sync.
    """
    last_batch_key = f"last_batch:{name}"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.update() as draft:
            if batch_id > draft.marks.get(last_batch_key, -1):
                process_batch(draft, batch_df)
                draft.marks[last_batch_key] = batch_id
            else:
                # A stateful query commits its state only if the batch is consumed.
                batch_df.write.format("noop").mode("append").save()

    checkpoint = store.root / f"_streams/{name}"
    return stream.writeStream.foreachBatch(publish_batch).option(
        "checkpointLocation", checkpoint
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the stream last ran, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
