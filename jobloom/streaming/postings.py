"""Streaming discovery of new openings from a capture stream.

Which listing pages count depends on every capture of a site that has arrived
so far (a chain is accepted page by page). Landing pages, probes and listing
pages all lie on the origin of their site, so a micro-batch can only change
the sites on the origins it brings captures of. Each batch lands its captures
in a table partitioned by origin, and derives the listings of those sites
alone, from their part of the table. Openings whose fingerprint is neither in
the seen set nor emitted by an earlier batch are emitted and added to the seen
store; the known fingerprints are read for this, one narrow column, but not
shuffled.

Every write is keyed by the batch id and overwritten on replay, and the state
(landed captures, listed and emitted openings) lives in tables, so a restart
neither loses nor repeats an opening.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobloom.functions.urls import origin
from jobloom.operators import dedup
from jobloom.plans.crawl import CrawlRun
from jobloom.rules import CANONICAL_COLUMNS
from jobloom.session import materialize
from jobloom.sources.captures import BODY_STAGES, CAPTURE_COLUMNS
from jobloom.sources.site_list import read_site_list
from jobloom.streaming.captures import CAPTURE_SCHEMA, capture_stream

# Parts that the origins are spread over; a batch reads only the parts of its own origins.
ORIGIN_PARTS = 64

LANDED_SCHEMA = T.StructType(CAPTURE_SCHEMA.fields + [
    T.StructField("origin", T.StringType()),
    T.StructField("part", T.IntegerType()),
    T.StructField("epoch", T.LongType()),
])

# What the sites on an origin listed after a batch; a null fingerprint marks an origin that the batch changed.
LISTED_SCHEMA = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("epoch", T.LongType()),
])

EMITTED_SCHEMA = T.StructType([
    T.StructField("source_site", T.StringType()),
    T.StructField("job_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("apply_url", T.StringType()),
    T.StructField("description_html", T.StringType()),
    T.StructField("description_text", T.StringType()),
    T.StructField("date_posted", T.DateType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("epoch", T.LongType()),
])


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType, parts: list[int] | None = None) -> DataFrame:
    """The rows of a state table, or of some of its parts; none where nothing was written yet."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    folders = [path] if parts is None else [f"{path}/part={part}" for part in parts]
    hadoop_paths = [(folder, jvm.org.apache.hadoop.fs.Path(folder)) for folder in folders]
    present = [folder for folder, hpath in hadoop_paths if hpath.getFileSystem(conf).exists(hpath)]
    if not present:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*present)


def _write_epoch(rows: DataFrame, path: str, *partitions: str) -> None:
    """Write one batch's rows; a replayed batch replaces what it wrote before."""
    (
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions).parquet(path)
    )


def _on_crawl_stage() -> Column:
    return F.col("stage").isin(*BODY_STAGES)


class PostingState:
    """The tables that a stream of new openings keeps under one folder.

    landed  - the captures so far, by part of their origin and batch;
    listed  - per batch, the fingerprints listed on each origin it changed;
    emitted - the openings emitted by each batch;
    seen    - their fingerprints, in the columns of a seen set.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        root = path.rstrip("/")
        self.landed_path, self.listed_path = f"{root}/landed", f"{root}/listed"
        self.emitted_path, self.seen_path = f"{root}/emitted", f"{root}/seen"

    def land(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch's captures; a part that much of the batch belongs to is written by several tasks."""
        placed = batch.select(*CAPTURE_COLUMNS, origin(F.col("url")).alias("origin")).select(
            "*", F.pmod(F.xxhash64("origin"), F.lit(ORIGIN_PARTS)).cast("int").alias("part"),
            F.lit(batch_id).cast("long").alias("epoch"))
        _write_epoch(placed.hint("rebalance", "part"), self.landed_path, "part", "epoch")

    def changed_origins(self, batch_id: int) -> DataFrame:
        """(origin, part) of the landing pages, probes and listing pages that a batch brought."""
        landed = _read_or_empty(self.spark, self.landed_path, LANDED_SCHEMA)
        return landed.where((F.col("epoch") == batch_id) & _on_crawl_stage()).select("origin", "part").distinct()

    def captures_on(self, origins: DataFrame, batch_id: int, with_details: bool) -> DataFrame:
        """All captures so far on these origins; detail pages may lie on any origin, so all of them are kept."""
        parts = [row.part for row in origins.select("part").distinct().collect()]
        own = _read_or_empty(self.spark, self.landed_path, LANDED_SCHEMA, parts).where(_on_crawl_stage())
        own = own.join(origins.select("origin"), "origin", "left_semi")
        if with_details:
            own = own.unionByName(
                _read_or_empty(self.spark, self.landed_path, LANDED_SCHEMA).where(~_on_crawl_stage()))
        return own.where(F.col("epoch") <= batch_id).select(*CAPTURE_COLUMNS)

    def emitted(self) -> DataFrame:
        return _read_or_empty(self.spark, self.emitted_path, EMITTED_SCHEMA)

    def still_listed(self) -> DataFrame:
        """Fingerprints that some site lists now: those of the latest batch that changed its origin."""
        listed = _read_or_empty(self.spark, self.listed_path, LISTED_SCHEMA)
        latest = materialize(listed.groupBy("origin").agg(F.max("epoch").alias("epoch")), "latest-listings")
        return listed.where("fingerprint is not null").join(latest, ["origin", "epoch"]).select("fingerprint")


def _unknown(openings: DataFrame, *known: DataFrame) -> DataFrame:
    """Openings whose fingerprint no known set holds.

    The known sets are first cut down to the fingerprints at hand, so a batch
    that is small enough to broadcast moves none of their rows.
    """
    for fingerprints in known:
        hits = fingerprints.select("fingerprint").join(openings.select("fingerprint"), "fingerprint", "left_semi")
        openings = openings.join(hits, "fingerprint", "left_anti")
    return openings


def emit_new_postings(state: PostingState, batch: DataFrame, batch_id: int, site_lines: DataFrame, seen: DataFrame,
                      enrich_details: bool = False) -> None:
    """Take in one batch of captures and emit the openings that it makes known."""
    state.land(batch if enrich_details else batch.where(_on_crawl_stage()), batch_id)
    origins = materialize(state.changed_origins(batch_id), "changed-origins")
    sites = read_site_list(site_lines).withColumn("origin", origin(F.col("site_url")))
    lines = sites.join(origins, "origin", "left_semi").select(
        F.col("site_ord").alias("line_no"), F.col("site_url").alias("line"))
    run = CrawlRun(lines, state.captures_on(origins, batch_id, enrich_details), enrich_details=enrich_details)

    keys = materialize(run.listed_openings, "listed-openings")
    epoch = F.lit(batch_id).cast("long").alias("epoch")
    on_origin = keys.join(sites, "site_ord").select("origin", "fingerprint").distinct()
    marks = origins.select("origin", F.lit(None).cast("string").alias("fingerprint"))
    _write_epoch(on_origin.unionByName(marks).select("*", epoch), state.listed_path, "epoch")

    openings = materialize(dedup.deduplicate_openings(keys), "openings")
    earlier = state.emitted().where(F.col("epoch") < batch_id)
    fresh = materialize(_unknown(openings, seen, earlier), "new-openings")
    _write_epoch(run.postings(fresh).select(*CANONICAL_COLUMNS, "fingerprint", epoch), state.emitted_path, "epoch")
    _write_epoch(fresh.select("fingerprint", F.current_timestamp().alias("added_at"),
                              F.lit(batch_id).cast("long").alias("batch_id")), state.seen_path, "batch_id")


def stream_new_postings(spark: SparkSession, site_lines: DataFrame, seen: DataFrame, source: str, state_path: str,
                        checkpoint: str, files_per_trigger: int | None = None, enrich_details: bool = False) -> DataFrame:
    """Emit each new opening once from a capture stream; returns the openings emitted and still listed.

    seen: the fixed seen set (fingerprint, ...). Emitted fingerprints are
    appended to a seen store under state_path, tagged with the batch. The site
    list and enrich_details must stay the same for as long as the state is
    used: sites are only looked at when captures of them arrive, and detail
    pages are only kept where they are asked for.
    """
    state = PostingState(spark, state_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        emit_new_postings(state, batch, batch_id, site_lines, seen, enrich_details)

    query = (
        capture_stream(spark, source, files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state.emitted().join(state.still_listed(), "fingerprint", "left_semi").select(
        *CANONICAL_COLUMNS, "fingerprint"
    )
