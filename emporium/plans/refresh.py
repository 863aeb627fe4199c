"""The whole incremental warehouse load: bronze, silver and gold in layer order.

Each run drains what has landed and stops; every hop keeps its own
checkpoint, so a stopped run resumes where it was and a run with no new files
changes no table.

- bronze: one file stream per feed (:mod:`emporium.plans.bronze`);
- silver: one stream per entity over its bronze table. Filter-only entities
  append through the Parquet file sink. Entities that keep their first landed
  row per key run ``foreachBatch``: a batch is merged into the key buckets it
  falls in, and a row that is loaded late but landed earlier replaces the one
  kept (:class:`~emporium.plans.merged_incremental.FirstLanded`). Geolocations
  load before customers and sellers, which look their zip up in silver geolocations;
- gold: customer and seller histories are streams over bronze that rebuild
  the touched keys (:mod:`emporium.plans.history_store`); the published
  dimensions and the fact are rebuilt from silver.

Hops of a layer that need nothing from each other run side by side: most of a small
hop's time is start-up and commits, which leave the executors idle.

Tables that are replaced as a whole are published: each version has its own
folder, and readers see the old one until the new one is complete.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium import feeds
from emporium.plans import bronze, gold, silver
from emporium.plans.history_store import apply_delivery, read_history
from emporium.plans.merged_incremental import BATCH_BUCKET, FirstLanded
from emporium.plans.tables import publish, published_at, read_if_written
from emporium.session import configure
from emporium.sources.landing import ANY_AGE

BATCH = "_batch"
# Hops that run at the same time.
SIDE_BY_SIDE = 5

STATELESS = {
    "geolocations": (feeds.GEOLOCATIONS, silver.silver_geolocations),
    "order_items": (feeds.ORDER_ITEMS, silver.silver_order_items),
    "payments": (feeds.PAYMENTS, silver.silver_payments),
    "reviews": (feeds.REVIEWS, silver.silver_reviews),
}
FIRST_SEEN = {
    "orders": (feeds.ORDERS, silver.silver_orders, ["order_id"]),
    "products": (feeds.PRODUCTS, silver.silver_products, ["product_id"]),
    "customers": (feeds.CUSTOMERS, silver.first_customers, ["customer_unique_id", "customer_id"]),
    "sellers": (feeds.SELLERS, silver.first_sellers, ["seller_id"]),
}
# Entities that carry the geolocation key of their zip, and the zip's column.
ZIPS = {"customers": "customer_zip_code_prefix", "sellers": "seller_zip_code_prefix"}


# Table comments recorded in the catalog, per layer.
LAYER_COMMENTS = {
    "bronze": "Landed records as loaded, typed where the feed has types; misfit text in "
              "_rescued_data; source file and landing time kept.",
    "silver": "Cleaned rows: not-NULL rules applied, first row per key kept where the "
              "entity is deduplicated, geolocation key attached.",
    "gold": "Star schema: published dimensions, type 2 customer and seller history, and "
            "the order item fact.",
}


def side_by_side(run: Callable, over: Iterable) -> list:
    """What ``run`` returns for each of ``over``, a few at a time; raises the first error once all have ended."""
    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        return list(pool.map(run, over))


class Warehouse:
    """Paths of one warehouse under ``root`` and the hops that fill them."""

    def __init__(self, spark: SparkSession, landing_root: str, root: str,
                 first_seen: str = "merge", catalog_prefix: str | None = None):
        """``first_seen`` chooses how deduplicated silver hops remember keys:
        ``"merge"`` merges each micro-batch into the buckets of its keys and
        gives the same tables in whatever order files land; ``"state"`` keeps
        seen keys in the streaming state store and needs files in landing order.

        The layers' databases are named bronze, silver and gold after
        ``catalog_prefix``. By default that is made from ``root``, so that two
        warehouses never share a table name."""
        self.spark = configure(spark)
        self.landing = landing_root
        self.root = root.rstrip("/")
        self.first_seen = first_seen
        self.catalog_prefix = catalog_prefix if catalog_prefix is not None else \
            f"wh_{hashlib.sha256(self.root.encode()).hexdigest()[:10]}_"
        self._digests: dict[str, str] = {}

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def checkpoint(self, hop: str) -> str:
        return f"{self.root}/_checkpoints/{hop}"

    def read(self, layer: str, name: str) -> DataFrame:
        path = self.path(layer, name)
        return self.spark.read.parquet(published_at(self.spark, path) or path).drop(BATCH, BATCH_BUCKET)

    # -- catalog -------------------------------------------------------------

    def database(self, layer: str) -> str:
        return f"{self.catalog_prefix}{layer}"

    def register(self) -> None:
        """Create the layer databases if absent."""
        for layer in ("bronze", "silver", "gold"):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} "
                           f"LOCATION '{self.root}/{layer}'")

    def _table(self, layer: str, name: str) -> None:
        """Register an external table once it holds data and if the name is free; let it show the published version."""
        comment = LAYER_COMMENTS[layer].replace("'", "")
        version = published_at(self.spark, self.path(layer, name))
        if version is None and read_if_written(self.spark, self.path(layer, name)) is None:
            return
        table = f"{self.database(layer)}.{name}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet "
                       f"LOCATION '{version or self.path(layer, name)}' COMMENT '{name}: {comment}'")
        if version:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")

    # -- hops ----------------------------------------------------------------

    def load_bronze(self) -> int:
        self._digests.clear()

        def load(feed: feeds.Feed) -> int:
            taken = bronze.load_bronze(self.spark, self.landing, feed,
                                       self.path("bronze", feed.folder),
                                       self.checkpoint(f"bronze_{feed.folder}"))
            self._table("bronze", feed.folder)
            return taken

        return sum(side_by_side(load, feeds.CSV_FEEDS))

    def _bronze_stream(self, feed: feeds.Feed) -> DataFrame:
        schema = self.spark.read.parquet(self.path("bronze", feed.folder)).schema
        return self.spark.readStream.schema(schema).option("maxFileAge", ANY_AGE).parquet(self.path("bronze", feed.folder))

    def _feed_digest(self, feed: feeds.Feed) -> str:
        """Digest of one bronze table's committed files, listed once after each load."""
        if feed.folder not in self._digests:
            digest = hashlib.sha256()
            table = read_if_written(self.spark, self.path("bronze", feed.folder))
            for name in sorted(table.inputFiles()) if table is not None else []:
                digest.update(name.encode("utf-8"))
            self._digests[feed.folder] = digest.hexdigest()
        return self._digests[feed.folder]

    def _hop(self, hop: str, feed: feeds.Feed, start, *more: feeds.Feed) -> None:
        """Run a hop over the bronze tables of ``feed`` and ``more`` unless they are
        unchanged since the hop last finished (it would find nothing new)."""
        marker = f"{self.root}/_markers/{hop}"
        digest = "-".join(self._feed_digest(f) for f in (feed, *more))
        done = read_if_written(self.spark, marker)
        if done is not None and done.first()[0] == digest:
            return
        start()
        self.spark.createDataFrame([(digest,)], "digest string").write.mode("overwrite") \
            .parquet(marker)

    def _run(self, stream_writer) -> int:
        """Drain one hop and stop; return the rows it took in."""
        query = stream_writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return sum(p["numInputRows"] for p in query.recentProgress)

    def seed_bronze(self, base_dir: str, names: list[str]) -> None:
        """Append landed feed tables' rows to bronze tables directly (their
        bronze rows are one projection away), for feeds already landed as
        tables rather than files."""
        from emporium.sources.landed import landed_bronze
        self._digests.clear()
        for feed in feeds.CSV_FEEDS:
            if feed.folder in names:
                landed_bronze(self.spark, base_dir, feed).write.mode("append") \
                    .parquet(self.path("bronze", feed.folder))

    def load_silver(self, only: list[str] | None = None) -> None:
        def append(name: str) -> None:
            feed, build = STATELESS[name]
            self._hop(f"silver_{name}", feed, lambda: self._run(
                build(self._bronze_stream(feed)).writeStream.format("parquet")
                .option("path", self.path("silver", name))
                .option("checkpointLocation", self.checkpoint(f"silver_{name}"))))
            self._table("silver", name)

        def keep_first(name: str) -> None:
            feed, build, keys = FIRST_SEEN[name]
            target = self.path("cleaned" if name in ZIPS else "silver", name)
            if self.first_seen == "state":
                self._hop(f"silver_{name}", feed, lambda: self._run(
                    self._stateful_first_seen(feed, name, keys).writeStream
                    .format("parquet").option("path", target)
                    .option("checkpointLocation", self.checkpoint(f"silver_{name}"))))
            else:
                self._hop(f"silver_{name}", feed, lambda: self._run(
                    self._bronze_stream(feed).writeStream
                    .foreachBatch(FirstLanded(
                        self.spark, f"{self.root}/_merging/{name}", target, keys[0], feed.names, build).process)
                    .option("checkpointLocation", self.checkpoint(f"silver_{name}"))))
            self._publish_with_zip_key("silver", name, feed, name)
            self._table("silver", name)

        for hop, names in ((append, STATELESS), (keep_first, FIRST_SEEN)):
            side_by_side(hop, [name for name in names if only is None or name in only])

    def _publish_with_zip_key(self, layer: str, name: str, feed: feeds.Feed, cleaned: str,
                              read=None) -> None:
        """Customers, sellers and their histories are kept without the geolocation
        key, which a later survey of their zip may bring. It is joined on here,
        whenever they or the geolocations changed."""
        if cleaned not in ZIPS:
            return

        def replace() -> None:
            rows = read() if read else self.read("cleaned", name).withColumn("geolocation_sk", F.lit(None))
            lookup = silver.zip_lookup(self.read("silver", "geolocations"))
            keyed = silver.with_geolocation_key(rows.drop("geolocation_sk"), ZIPS[cleaned], lookup)
            publish(keyed.select(*rows.columns), self.path(layer, name))

        self._hop(f"{layer}_{name}_published", feed, replace, feeds.GEOLOCATIONS)

    def _stateful_first_seen(self, feed: feeds.Feed, name: str, keys: list[str]) -> DataFrame:
        """Rules, then each key's first-seen row from the state store."""
        from emporium.operators.first_seen import first_seen_stream
        from emporium.operators import quality
        rows = self._bronze_stream(feed).select(*feed.names, "ingest_time")
        rule = {"orders": "order_id", "products": "product_id", "customers": "customer_unique_id",
                "sellers": "seller_id"}[name]
        rows = rows.where(quality.passes((f"valid_{rule}", f"{rule} IS NOT NULL")))
        return first_seen_stream(rows, keys)

    def load_histories(self, only: list[str] | None = None) -> None:
        specs = {
            "dim_customers": (feeds.CUSTOMERS, "customer_unique_id", gold.customer_history),
            "dim_sellers": (feeds.SELLERS, "seller_id", gold.seller_history),
        }

        def maintain(name: str) -> None:
            feed, key, build = specs[name]
            table = self.path("cleaned", name)

            def apply(batch: DataFrame, batch_id: int) -> None:
                # The geolocation key is filled in on publishing.
                apply_delivery(self.spark, self.path("cleaned", f"{name}_changes"), table,
                               batch.select(*feed.names, "ingest_time"), batch_id, key, lambda rows: build(
                                   rows.select(*feed.names, "ingest_time", F.lit(None).cast("bigint").alias("geolocation_sk"))))

            self._hop(f"gold_{name}", feed, lambda: self._run(
                self._bronze_stream(feed).writeStream.foreachBatch(apply)
                .option("checkpointLocation", self.checkpoint(f"gold_{name}"))))
            self._publish_with_zip_key("gold", name, feed, name.removeprefix("dim_"),
                                       lambda: read_history(self.spark, table, key))
            self._table("gold", name)

        side_by_side(maintain, [name for name in specs if only is None or name in only])

    def publish_gold(self) -> DataFrame:
        def fact() -> DataFrame:
            return gold.order_item_fact(
                self.read("silver", "order_items"), self.read("silver", "orders"),
                self.read("silver", "payments"), self.read("silver", "products"),
                self.read("silver", "customers"),
                self.read("gold", "dim_customers"), self.read("gold", "dim_sellers"))

        def replace(name: str) -> DataFrame:
            rows = fact() if name == "fct_order_items" else self.read("silver", name.removeprefix("dim_"))
            table = publish(rows, self.path("gold", name))
            self._table("gold", name)
            return table

        return side_by_side(replace, ("fct_order_items", "dim_orders", "dim_products", "dim_payments", "dim_reviews"))[0]

    def refresh(self) -> DataFrame:
        """One run through every hop; returns the fact table. A run that
        finds no new files leaves every table as it is."""
        self.register()
        self.load_bronze()
        self.load_silver()
        self.load_histories()
        state = self._bronze_state()
        if self._published_state() == state:
            return self.read("gold", "fct_order_items")
        fact = self.publish_gold()
        self.spark.createDataFrame([(state,)], "bronze_state string").write.mode("overwrite") \
            .parquet(self.path("gold", "_published"))
        return fact

    def _bronze_state(self) -> str:
        """Digest of the committed files of every bronze table (from the
        tables' file listings; no data is read)."""
        digest = hashlib.sha256()
        for feed in feeds.CSV_FEEDS:
            digest.update(self._feed_digest(feed).encode("ascii"))
        return digest.hexdigest()

    def _published_state(self) -> str | None:
        """Bronze state the gold tables were last published from; a run that
        stopped before publishing leaves it behind, so the next run publishes."""
        published = read_if_written(self.spark, self.path("gold", "_published"))
        return None if published is None else published.first()[0]
