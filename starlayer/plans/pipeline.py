"""The retail pipeline as rerunnable jobs: landing files to a gold star schema.

Order of a refresh (``medallion_refresh``):

1. bronze ingest of every dataset in the manifest (incremental, exactly once per file);
2. the four silver jobs (each replaces its table with a new snapshot), then table
   registration; silver products also appends its new rows to a change table;
3. the product stage stream (quality rules) and the type-2 product dimension stream;
4. the type-1 customer dimension merge;
5. the order fact merge, last, because it looks up both dimensions.

Every step can be rerun at any time: with no new files nothing changes; after a
stop, the next run resumes from the streams' checkpoints and the tables' last
committed snapshots.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.config import apply_runtime_settings
from starlayer.operators.difference import LEFT, RIGHT, row_difference, surplus
from starlayer.operators.materialize import stable
from starlayer.operators.quality import keep_passing
from starlayer.operators.versions import assert_one_row_per_key, latest_per_key
from starlayer.plans import gold, reports, silver
from starlayer.sources.partitioned import PartitionedTable
from starlayer.sources.tables import (
    SnapshotTable,
    add_missing_columns,
    ensure_schemas,
    list_children,
    list_committed,
    path_exists,
    register_table,
)
from starlayer.streaming.changes import (
    append_loads,
    expose_stream_view,
    run_batches,
    run_rules_stage,
    run_scd2_stream,
    stream_changes,
)
from starlayer.streaming.ingest import FILES_A_BATCH, IngestResult, check_dataset_name, ingest_dataset, read_bronze

# What makes two landed rows the same product change.
PRODUCT_CHANGE_KEY = ("product_id", "changed_at")

#: Datasets whose new files are ingested at the same time.
INGESTS_AT_ONCE = 4

MANIFEST = ("orders", "products", "customers", "regions")


@dataclass(frozen=True)
class Layout:
    """Storage roots and catalog schema names of one pipeline deployment."""

    landing: str
    storage: str
    bronze_schema: str = "bronze"
    silver_schema: str = "silver"
    gold_schema: str = "gold"
    # Let columns that are new in landed files extend the tables. Otherwise their values
    # go to ``_rescued_data``.
    new_columns: bool = False
    # Landed files that one micro-batch of an ingest takes.
    files_a_batch: int = FILES_A_BATCH

    def path(self, layer: str, name: str = "") -> str:
        base = f"{self.storage.rstrip('/')}/{layer}"
        return f"{base}/{name}" if name else base

    @property
    def bronze(self) -> str:
        return self.path("bronze")

    @property
    def state(self) -> str:
        return self.path("_state")

    def silver_table(self, dataset: str) -> SnapshotTable:
        return SnapshotTable(self.path("silver", dataset))

    def gold_table(self, name: str) -> SnapshotTable | PartitionedTable:
        """The order fact is divided by year, so that a merge writes only the years it changes."""
        if name == "fact_orders":
            return PartitionedTable(self.path("gold", name), "year", near=("order_id",))
        return SnapshotTable(self.path("gold", name))

    @property
    def product_changes(self) -> str:
        return self.path("silver", "products_changes")

    @property
    def product_stage(self) -> str:
        return self.path("gold", "products_stage")

    @property
    def fact_changes(self) -> str:
        return self.path("gold", "fact_orders_changes")

    @property
    def product_rule_failures(self) -> str:
        return self.path("gold", "product_rule_failures")

    def name(self, layer: str, table: str) -> str:
        schema = {"bronze": self.bronze_schema, "silver": self.silver_schema, "gold": self.gold_schema}[layer]
        return f"{schema}.{table}"


def create_layer_schemas(spark: SparkSession, layout: Layout) -> None:
    ensure_schemas(spark, layout.bronze_schema, layout.silver_schema, layout.gold_schema)


# Bronze.

def run_bronze_ingest(spark: SparkSession, layout: Layout, dataset: str) -> IngestResult:
    """Ingest the new files of one dataset and register ``bronze.<dataset>``."""
    apply_runtime_settings(spark)
    check_dataset_name(dataset)
    result = ingest_dataset(
        spark, dataset, layout.landing, layout.bronze, layout.state, layout.files_a_batch, layout.new_columns
    )
    location, name = f"{layout.bronze}/{dataset}", layout.name("bronze", dataset)
    if path_exists(spark, location):
        ensure_schemas(spark, layout.bronze_schema)
        register_table(spark, name, location, repoint=False, recursive=True)
        add_missing_columns(spark, name, bronze_rows(spark, layout, dataset).schema)
        spark.catalog.refreshTable(name)
    return result


def run_bronze_manifest(spark: SparkSession, layout: Layout, manifest=MANIFEST) -> DataFrame:
    """Ingest every dataset of the manifest, each with its own state; one report row
    per dataset with the files and rows this run added.

    ``INGESTS_AT_ONCE`` datasets are ingested side by side, as small drops leave most of a
    cluster idle. If one fails, the others are still completed before the error is raised.
    """
    for dataset in manifest:
        check_dataset_name(dataset)
    ensure_schemas(spark, layout.bronze_schema)
    with ThreadPoolExecutor(INGESTS_AT_ONCE) as pool:
        results = list(pool.map(lambda dataset: run_bronze_ingest(spark, layout, dataset), manifest))
    return spark.createDataFrame(
        [(r.dataset, r.files, r.rows_added) for r in results],
        "dataset STRING, files BIGINT, rows_added BIGINT",
    )


def bronze_rows(spark: SparkSession, layout: Layout, dataset: str) -> DataFrame:
    return read_bronze(spark, layout.bronze, layout.state, dataset)


def rescued_data_audit(spark: SparkSession, layout: Layout, manifest=MANIFEST) -> DataFrame:
    """Per bronze dataset: its rows, and how many of them hold rescued values."""
    counts = [
        bronze_rows(spark, layout, dataset).agg(
            F.lit(dataset).alias("dataset"), F.count("*").alias("rows"), F.count(silver.RESCUE_COL).alias("rescued_rows")
        )
        for dataset in manifest
    ]
    return reduce(DataFrame.unionByName, counts)


# Silver.

def bronze_mark(spark: SparkSession, layout: Layout, dataset: str) -> str:
    """Identifies the bronze content of a dataset: its latest ingest batch folder."""
    batches = [n for n in list_children(spark, f"{layout.bronze}/{dataset}") if n.startswith("batch-")]
    return batches[-1] if batches else ""


def _replace_silver(
    spark: SparkSession, layout: Layout, dataset: str, build, skip_unchanged: bool = False
) -> str:
    """Replace silver ``dataset`` with ``build()``; with ``skip_unchanged`` keep the
    current snapshot when bronze has no batch it was not built from."""
    table = layout.silver_table(dataset)
    mark = bronze_mark(spark, layout, dataset)
    path = table.current_path(spark)
    if not (skip_unchanged and path is not None and table.source_mark(spark) == mark):
        path = table.write(spark, build(), source_mark=mark)
    ensure_schemas(spark, layout.silver_schema)
    register_table(spark, layout.name("silver", dataset), path, repoint=True)
    return path


def run_silver_orders(spark: SparkSession, layout: Layout, skip_unchanged: bool = False) -> str:
    return _replace_silver(
        spark, layout, "orders", lambda: silver.orders_silver(bronze_rows(spark, layout, "orders")), skip_unchanged
    )


def run_silver_customers(spark: SparkSession, layout: Layout, skip_unchanged: bool = False) -> str:
    return _replace_silver(
        spark,
        layout,
        "customers",
        lambda: silver.customers_silver(bronze_rows(spark, layout, "customers")),
        skip_unchanged,
    )


def run_silver_regions(spark: SparkSession, layout: Layout, skip_unchanged: bool = False) -> str:
    return _replace_silver(
        spark,
        layout,
        "regions",
        lambda: silver.regions_silver(spark.table(layout.name("bronze", "regions"))),
        skip_unchanged,
    )


def run_silver_products(spark: SparkSession, layout: Layout, skip_unchanged: bool = False) -> str:
    """Replace silver products and append the rows of newly ingested bronze batches
    to the product change table that feeds the dimension stream. Each landing time is one
    write there; it is marked by whether it sends product changes again."""
    ensure_schemas(spark, layout.silver_schema)
    fn = silver.prepare_discount_function(spark, layout.silver_schema)
    bronze = bronze_rows(spark, layout, "products")
    path = _replace_silver(spark, layout, "products", lambda: silver.products_silver(bronze, fn), skip_unchanged)
    done = set(list_committed(spark, layout.product_changes))
    for part in list_committed(spark, f"{layout.bronze}/products"):
        if part not in done:
            rows = bronze.where(F.col(silver.INGEST_BATCH_COL) == _batch_number(part))
            append_loads(_with_batch(rows, fn), layout.product_changes, "landed_at", PRODUCT_CHANGE_KEY, part)
    return path


def _batch_number(part: str) -> int:
    """The ingest batch that a bronze folder such as ``batch-000000007`` holds."""
    return int(part.removeprefix("batch-"))


def _not_applied(spark: SparkSession, layout: Layout, dataset: str, applied: str | None) -> DataFrame:
    """Bronze rows of the ingest batches after ``applied``; all rows if that isn't known.

    Rows are chosen by the batch that brought them, as landing times can repeat or come
    late."""
    rows = bronze_rows(spark, layout, dataset)
    return rows.where(F.col(silver.INGEST_BATCH_COL) > _batch_number(applied)) if applied else rows


def _with_batch(bronze: DataFrame, fn: str) -> DataFrame:
    """Silver product rows that keep the bronze batch they came from."""
    transformed = silver.products_silver(bronze.withColumnRenamed(silver.INGEST_BATCH_COL, "__sl_batch"), fn)
    return transformed.withColumnRenamed("__sl_batch", silver.INGEST_BATCH_COL)


SILVER_JOBS = {
    "orders": run_silver_orders,
    "customers": run_silver_customers,
    "products": run_silver_products,
    "regions": run_silver_regions,
}


def run_silver(spark: SparkSession, layout: Layout, skip_unchanged: bool = False, datasets=MANIFEST) -> None:
    """The silver jobs of ``datasets``. ``skip_unchanged`` keeps a table whose bronze input has
    no new batch, so a run with no new files rewrites nothing."""
    for dataset in datasets:
        SILVER_JOBS[dataset](spark, layout, skip_unchanged)


def register_layer_tables(spark: SparkSession, layout: Layout, datasets=MANIFEST) -> DataFrame:
    """Create the three layer schemas and register the bronze and silver tables over
    their stored data. Existing registrations are left as they are. Returns one row
    per table with its row count read by name."""
    create_layer_schemas(spark, layout)
    rows = []
    for dataset in datasets:
        bronze_loc = f"{layout.bronze}/{dataset}"
        if path_exists(spark, bronze_loc):
            register_table(spark, layout.name("bronze", dataset), bronze_loc, repoint=False, recursive=True)
            rows.append(("bronze", dataset))
        silver_loc = layout.silver_table(dataset).current_path(spark)
        if silver_loc:
            register_table(spark, layout.name("silver", dataset), silver_loc, repoint=False)
            rows.append(("silver", dataset))
    counts = [(layer, t, spark.table(layout.name(layer, t)).count()) for layer, t in rows]
    return spark.createDataFrame(counts, "layer STRING, table_name STRING, row_count BIGINT")


# Gold: products.

PRODUCT_STAGE_VIEW = "dim_products_view"


def run_product_stage(spark: SparkSession, layout: Layout) -> None:
    """Stream new product changes through the quality rules into the stage table, from
    which the dimension streams them. A second table keeps the failures per rule and batch."""
    if not list_committed(spark, layout.product_changes):
        return
    run_rules_stage(
        stream_changes(spark, layout.product_changes).drop(silver.INGEST_BATCH_COL),
        gold.PRODUCT_RULES,
        layout.product_stage,
        layout.product_rule_failures,
        f"{layout.state}/products_stage",
        name="products_stage",
    )
    ensure_schemas(spark, layout.gold_schema)
    for table, path in (("products_stage", layout.product_stage), ("product_rule_failures", layout.product_rule_failures)):
        if path_exists(spark, path):
            register_table(spark, layout.name("gold", table), path, repoint=False, recursive=True)
            spark.catalog.refreshTable(layout.name("gold", table))


def run_dim_products(spark: SparkSession, layout: Layout) -> None:
    """Fold new stage rows into the type-2 product dimension."""
    if not path_exists(spark, layout.product_stage):
        return
    _fold_products(spark, layout, expose_stream_view(spark, layout.product_stage, PRODUCT_STAGE_VIEW))


def run_corrected_products(spark: SparkSession, layout: Layout) -> None:
    """Fold all new product changes into the type-2 dimension, corrections sent later too.

    A change that is sent again replaces the earlier one if it landed later, or at the same time
    and is marked ``resent``. A dimension is fed by this job or by ``run_dim_products``, not both.
    """
    if path_exists(spark, layout.product_changes):
        changes = stream_changes(spark, layout.product_changes, skip_change_commits=False)
        _fold_products(spark, layout, keep_passing(changes, gold.PRODUCT_RULES), ("landed_at", "resent"))


def _fold_products(spark: SparkSession, layout: Layout, source: DataFrame, precedence: tuple[str, ...] = ()) -> None:
    table = layout.gold_table("dim_products")
    name = layout.name("gold", "dim_products")
    ensure_schemas(spark, layout.gold_schema)
    run_scd2_stream(
        spark,
        source,
        table,
        log_root=f"{layout.state}/dim_products_changes",
        checkpoint=f"{layout.state}/dim_products",
        key_cols=["product_id"],
        sequence_col="changed_at",
        tracked_cols=gold.PRODUCT_TRACKED,
        on_commit=lambda path: register_table(spark, name, path, repoint=True),
        name="dim_products",
        precedence=precedence,
    )


# Gold: customers and the fact.

def run_dim_customers(spark: SparkSession, layout: Layout) -> str | None:
    """Merge the customer loads not yet applied into the type-1 dimension."""
    table = layout.gold_table("dim_customers")
    current = table.read(spark)
    mark, applied = bronze_mark(spark, layout, "customers"), table.source_mark(spark)
    if current is not None and applied == mark:
        return None
    loads = silver.customers_silver(_not_applied(spark, layout, "customers", applied if current is not None else None))
    updated = gold.customer_dimension(loads, current)
    path = table.write(spark, updated, source_mark=mark)
    ensure_schemas(spark, layout.gold_schema)
    register_table(spark, layout.name("gold", "dim_customers"), path, repoint=True)
    return path


def run_fact_orders(spark: SparkSession, layout: Layout) -> str | None:
    """Merge order versions landed since the last run into the fact by order id, and
    resolve keys left NULL once their customer or product has arrived.

    An order that gets a new version, or still lacks a key, is built anew from all its landed
    versions. So one that lands late never replaces a newer one."""
    table = layout.gold_table("fact_orders")
    inputs = [
        layout.silver_table("orders").current_path(spark),
        layout.gold_table("dim_customers").current_path(spark),
        layout.gold_table("dim_products").current_path(spark),
    ]
    batch = bronze_mark(spark, layout, "orders")
    mark = "|".join([*map(str, inputs), batch])
    applied = table.source_mark(spark)
    if applied == mark:
        return table.current_path(spark)
    current = table.read(spark)
    customers = layout.gold_table("dim_customers").read(spark)
    products = layout.gold_table("dim_products").read(spark)
    orders = silver.orders_silver(bronze_rows(spark, layout, "orders"))
    loaded = orders
    if current is not None:
        loaded = silver.orders_silver(_not_applied(spark, layout, "orders", applied.rpartition("|")[2]))
        unresolved = current.where("customer_key IS NULL OR product_key IS NULL").select("order_id")
        orders = orders.join(loaded.select("order_id").unionByName(unresolved).distinct(), "order_id", "left_semi")
    assert_one_row_per_key(loaded.drop("source_file"), ["order_id", "landed_at"], "order load")
    source = gold.fact_rows(gold.latest_orders(orders), customers, products).select(*gold.FACT_COLUMNS)
    path = table.merge(spark, source, ["order_id"], source_mark=mark)
    ensure_schemas(spark, layout.gold_schema)
    table.register(spark, layout.name("gold", "fact_orders"))
    return path


def fact_orders_table(spark: SparkSession, layout: Layout) -> DataFrame:
    """The stored fact with the published columns."""
    return layout.gold_table("fact_orders").read(spark).select(*gold.FACT_COLUMNS)


def record_fact_changes(spark: SparkSession, layout: Layout) -> None:
    """Append what each new version of the fact inserted or updated to the gold table
    ``fact_orders_changes``, which only grows.

    ``fact_version`` numbers the versions. Each has a folder of its own, so a run after a stop
    adds what is missing and records nothing twice.
    """
    table, name, before = layout.gold_table("fact_orders"), layout.name("gold", "fact_orders_changes"), None
    recorded = set(list_committed(spark, layout.fact_changes))
    for version in table.versions(spark):
        part = version.rpartition("/")[2].removesuffix(".json")
        if part not in recorded:
            changes = table.changed_rows(spark, before, version, ["order_id"])
            changes = changes.select(F.lit(int(part[1:])).alias("fact_version"), "change_type", *gold.FACT_COLUMNS)
            changes.write.mode("overwrite").parquet(f"{layout.fact_changes}/{part}")
        before = version
    if before:
        register_table(spark, name, layout.fact_changes, repoint=False, recursive=True)
        spark.catalog.refreshTable(name)


def follow_fact_changes(
    spark: SparkSession, feed: str, copy: PartitionedTable, checkpoint: str, most_batches: int | None = None
) -> None:
    """Bring ``copy``, a copy of the order fact kept elsewhere, up to date from the table ``feed``.

    The feed is read by its name as a stream. The copy keeps the ``fact_version`` of each order,
    and only later changes apply; so one that comes again, or late, has no effect.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(batch.drop("change_type"), ["order_id"], "fact_version")
        held = copy.read(spark)
        if held is not None:
            held = held.select("order_id", F.col("fact_version").alias("held"))
            latest = latest.join(held, "order_id", "left").where("held IS NULL OR held < fact_version").drop("held")
        copy.merge(spark, latest, ["order_id"])

    changes = spark.readStream.option("maxFileAge", "36500d").option("maxFilesPerTrigger", str(FILES_A_BATCH)).table(feed)
    run_batches(changes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint), most_batches)


def fact_changes_by_year(spark: SparkSession, layout: Layout, before: str, after: str) -> DataFrame:
    """What happened to each year of the fact between two of its versions: rows before and
    after, orders that are new or differ, and how many of the year's data files are still used."""
    table = layout.gold_table("fact_orders")
    old, new = (table.read(spark, version).select(*gold.FACT_COLUMNS) for version in (before, after))
    sides = old.select("order_id", F.col("year").alias("old_year"), F.struct(*gold.FACT_COLUMNS).alias("old")).join(
        new.select("order_id", F.col("year").alias("new_year"), F.struct(*gold.FACT_COLUMNS).alias("new")), "order_id", "full"
    )
    differs = ~F.col("old").eqNullSafe(F.col("new"))
    moved = F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col("old_year").eqNullSafe(F.col("new_year"))
    here = F.array(
        F.when(F.col("old").isNotNull(), F.struct(F.col("old_year").alias("year"), F.lit(1).alias("before"), F.lit(0).alias("after"), (differs & moved).alias("changed"))),
        F.when(F.col("new").isNotNull(), F.struct(F.col("new_year").alias("year"), F.lit(0).alias("before"), F.lit(1).alias("after"), differs.alias("changed"))),
    )
    years = sides.select(F.explode(here).alias("side")).where("side IS NOT NULL").groupBy("side.year").agg(
        F.sum("side.before").alias("rows_before"), F.sum("side.after").alias("rows_after"), F.count_if("side.changed").alias("changed_rows")
    )
    used = table.files_by_part(spark, after).select("file", F.lit(1).alias("used"))
    files = table.files_by_part(spark, before).join(used, "file", "left").groupBy(F.col("part").alias("file_year")).agg(
        F.count("*").alias("files_before"), F.count("used").alias("files_kept")
    )
    return years.join(files, F.col("year").eqNullSafe(F.col("file_year")), "left").drop("file_year").fillna(0, ["files_before", "files_kept"])


# Audits.

def audit_gold(spark: SparkSession, layout: Layout) -> DataFrame:
    """Compare the gold tables, which grow by merges, with a rebuild from all bronze rows.

    One row per table: the rows of both sides, those that the stored table lacks (``missing_rows``)
    and those that it has too many (``surplus_rows``). The differing rows themselves are stored as
    gold tables ``<table>_differences``, for repair: ``left_copies`` counts a row's copies in the
    stored table, ``right_copies`` those in the rebuild. The gold tables stay as they are.
    """
    apply_runtime_settings(spark)
    customers = gold.customer_dimension(silver.customers_silver(bronze_rows(spark, layout, "customers")))
    stage = gold.product_stage(silver.products_silver(bronze_rows(spark, layout, "products")))
    customers, products = stable(customers), stable(gold.product_dimension(stage))
    orders = gold.latest_orders(silver.orders_silver(bronze_rows(spark, layout, "orders")))
    rebuilt = {"dim_customers": customers, "dim_products": products, "fact_orders": gold.fact_rows(orders, customers, products)}
    columns = {"dim_customers": customers.columns, "dim_products": gold.DIM_PRODUCT_COLUMNS, "fact_orders": gold.FACT_COLUMNS}
    found = []
    for name, rows in rebuilt.items():
        stored = layout.gold_table(name).read(spark).select(*columns[name])
        found.append((name, *_audited(spark, stored, rows.select(*columns[name]), layout.gold_table(f"{name}_differences"))))
    return spark.createDataFrame(found, "table_name STRING, stored_rows BIGINT, rebuilt_rows BIGINT, missing_rows BIGINT, surplus_rows BIGINT")


def _audited(spark: SparkSession, stored: DataFrame, rebuilt: DataFrame, differences: SnapshotTable) -> tuple[int, int, int, int]:
    """Store the rows in which ``rebuilt`` differs from ``stored``; return the rows of both, and the
    missing and the surplus ones.

    ``rebuilt`` is made only once: the differences are exact, so they and the stored rows tell its size.
    """
    differences.write(spark, row_difference(stored, rebuilt))
    missing, extra = differences.read(spark).agg(surplus(RIGHT, LEFT), surplus(LEFT, RIGHT)).first()
    held = stored.count()
    return held, held + missing - extra, missing, extra


# Stored reports.

REPORTS = {"sales_report": reports.sales_rows, "star_schema_report": reports.star_schema_report}


def run_report(spark: SparkSession, layout: Layout, name: str) -> str:
    """Store a report of ``REPORTS`` as a gold table, made from the stored gold tables, and
    register it. It is kept as it is while the tables that it reads haven't changed."""
    table = layout.gold_table(name)
    sources = [layout.gold_table(t) for t in ("fact_orders", "dim_products", "dim_customers")]
    if name == "sales_report":
        sources.append(layout.silver_table("regions"))
    mark = "|".join(str(source.current_path(spark)) for source in sources)
    path = table.current_path(spark)
    if path is None or table.source_mark(spark) != mark:
        path = table.write(spark, REPORTS[name](*[source.read(spark) for source in sources]), source_mark=mark)
    register_table(spark, layout.name("gold", name), path, repoint=True)
    return path


def medallion_refresh(spark: SparkSession, layout: Layout, manifest=MANIFEST) -> DataFrame:
    """Run every step in order and report the gold tables' row counts."""
    apply_runtime_settings(spark)
    create_layer_schemas(spark, layout)
    run_bronze_manifest(spark, layout, manifest)
    run_silver(spark, layout, skip_unchanged=True)
    register_layer_tables(spark, layout, manifest)
    run_product_stage(spark, layout)
    run_dim_products(spark, layout)
    run_dim_customers(spark, layout)
    run_fact_orders(spark, layout)
    counts = [
        (name, layout.gold_table(name).read(spark).count())
        for name in ("dim_customers", "dim_products", "fact_orders")
    ]
    return spark.createDataFrame(counts, "table_name STRING, row_count BIGINT")
