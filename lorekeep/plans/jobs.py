"""Jobs that write tables: enrich, ingest, publish, bookmark lists and the cleaned log.

Each job writes under a new folder in the shared work folder (see
:func:`lorekeep.session.run_dir`) and returns the written table read back, so
the result's lineage starts at the stored files.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lorekeep.operators import bookmarks, columns, layout, pages, recommend, summary, tags, timeline
from lorekeep.schema import CATALOG_ORDER, RECORDS
from lorekeep.session import run_dir
from lorekeep.sources import catalog_files, shelves
from lorekeep.sources.tables import read_table, table_path


class CatalogCheckError(ValueError):
    """The records table breaks a rule the catalog relies on."""


def check_records(records: DataFrame) -> DataFrame:
    """The records with the declared columns cast to their types, extra columns kept.

    Raises :class:`CatalogCheckError` when a declared column is missing, an id
    is null or repeated, or a catalog position repeats.  The checks shuffle only
    the key columns.
    """
    missing = [f.name for f in RECORDS.fields if f.name not in records.columns]
    if missing:
        raise CatalogCheckError(f"records lack declared columns: {missing}")
    declared = [F.col(f.name).cast(f.dataType).alias(f.name) for f in RECORDS.fields]
    extra = [c for c in records.columns if c not in RECORDS.fieldNames()]
    typed = records.select(*declared, *extra)
    if typed.where(F.col("id").isNull()).limit(1).count():
        raise CatalogCheckError("records have a null id")
    if typed.groupBy("id").count().where(F.col("count") > 1).limit(1).count():
        raise CatalogCheckError("records repeat an id")
    positions = typed.groupBy(*CATALOG_ORDER).count().where(F.col("count") > 1)
    if positions.limit(1).count():
        raise CatalogCheckError("records repeat a catalog position")
    return typed


def enrich_records_to(records: DataFrame, out: str) -> DataFrame:
    """Check the records, add ``level_num`` and ``year``, and write them to ``out``.

    Nothing is written when a check fails.  The stored table is partitioned by
    category, so a category filter reads only its own files.  Rows are first
    range-partitioned and sorted in catalog order: each task writes one
    contiguous slice of the catalog (a few files, not one per category per
    input task), a large category is split over several tasks, and the files'
    min/max statistics on ``record_pos`` let later range filters skip files.
    """
    spark = records.sparkSession
    enriched = columns.enrich(check_records(records))
    laid_out = enriched.repartitionByRange(*CATALOG_ORDER).sortWithinPartitions(*CATALOG_ORDER)
    laid_out.write.mode("overwrite").partitionBy("category_id").parquet(out)
    # Under the declared schema a category id such as '001' stays text.
    stored = spark.read.schema(enriched.schema).parquet(out)
    return stored.select(*enriched.columns)


def enrich_records(spark: SparkSession, folder: str) -> DataFrame:
    records = spark.read.parquet(table_path(folder, "lore_records"))
    return enrich_records_to(records, os.path.join(run_dir(spark, "enrich_records"), "records"))


def ingest_catalog_files_to(files: DataFrame, out: str) -> DataFrame:
    """Validate and flatten raw catalog files into ``out``; return the records table."""
    return ingest_parsed_to(catalog_files.parse_files(files), out)


def ingest_parsed_to(parsed: DataFrame, out: str) -> DataFrame:
    """``ingest_catalog_files_to`` over parsed files.

    The JSON is parsed once into a staged table, and every output is derived
    from it: ``records`` (accepted), ``categories`` (every category found, empty
    ones included), and ``quarantine/files`` and ``quarantine/records``.
    """
    spark = parsed.sparkSession
    staged_path = os.path.join(out, "staged")
    parsed.drop("content").write.mode("overwrite").parquet(staged_path)
    parsed = spark.read.parquet(staged_path)
    flat = catalog_files.records_of(parsed)
    # Read back from files, the repeated ids have a known size: where they are few, Spark sends
    # them to the records instead of shuffling all texts.
    repeated_path = os.path.join(out, "quarantine", "repeated_ids")
    catalog_files.duplicates_of(flat).select("id").write.mode("overwrite").parquet(repeated_path)
    repeated = spark.read.parquet(repeated_path)
    catalog_files.invalid_of(parsed).write.mode("overwrite").parquet(
        os.path.join(out, "quarantine", "files")
    )
    catalog_files.rejected_records(flat, repeated).write.mode("overwrite").parquet(
        os.path.join(out, "quarantine", "records")
    )
    catalog_files.categories_of(parsed).write.mode("overwrite").parquet(
        os.path.join(out, "categories")
    )
    records_path = os.path.join(out, "records")
    catalog_files.accepted_records(flat, repeated).write.mode("overwrite").parquet(records_path)
    return spark.read.parquet(records_path)


def ingest_catalog_files(spark: SparkSession, folder: str) -> DataFrame:
    files = read_table(spark, folder, "catalog_files")
    return ingest_catalog_files_to(files, run_dir(spark, "ingest_catalog_files"))


def clean_toggle_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write the distinct clicks and, aside, the clicks without a record id."""
    toggles = read_table(spark, folder, "star_toggles")
    out = run_dir(spark, "clean_toggle_log")
    bookmarks.quarantined_toggles(toggles).write.mode("overwrite").parquet(
        os.path.join(out, "quarantine")
    )
    clean_path = os.path.join(out, "clicks")
    bookmarks.clean_toggle_log(toggles).write.mode("overwrite").parquet(clean_path)
    return spark.read.parquet(clean_path)


def write_bookmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Store each user's bookmark list, folded from the toggle log, as a JSON payload."""
    toggles = read_table(spark, folder, "star_toggles")
    path = os.path.join(run_dir(spark, "write_bookmarks"), "shelves")
    shelves.write_shelves(bookmarks.bookmark_payloads(toggles), path)
    return spark.read.parquet(path)


def refresh_bookmark_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the stored lists with the toggle log and store the new lists."""
    snapshots = read_table(spark, folder, "shelf_snapshots")
    toggles = read_table(spark, folder, "star_toggles")
    path = os.path.join(run_dir(spark, "refresh_bookmark_snapshots"), "shelves")
    shelves.write_shelves(bookmarks.refresh_shelves(snapshots, toggles), path)
    return spark.read.parquet(path)


def publish_views(
    records: DataFrame,
    categories: DataFrame,
    icons: DataFrame,
    rings: DataFrame,
    toggles: DataFrame,
    out: str,
) -> DataFrame:
    """Write the page-load views under ``out`` and return a manifest of them.

    The records are checked and enriched once into a staged table; every view
    reads that table.  The manifest has one row per view: ``view``, ``path``
    and ``rows``.
    """
    spark = records.sparkSession
    staged = enrich_records_to(records, os.path.join(out, "records"))
    views = {
        "dashboard": bookmarks.dashboard_all_users(staged, categories, toggles),
        "level_bars": summary.level_bars(staged),
        "category_overview": summary.category_overview(staged, categories, icons),
        "top_classified": summary.top_classified(staged),
        "timeline": timeline.timeline_positions(staged),
        "ring_map": layout.ring_layout(staged, rings),
    }

    def publish(name: str) -> tuple[str, str, int]:
        path = os.path.join(out, name)
        views[name].write.mode("overwrite").parquet(path)
        return name, path, spark.read.parquet(path).count()

    # The views are independent, so their jobs run side by side and share the cluster.
    with ThreadPoolExecutor(max_workers=len(views)) as pool:
        manifest = list(pool.map(publish, views))
    return spark.createDataFrame(manifest, "view string, path string, rows bigint")


def publish_catalog_views(spark: SparkSession, folder: str) -> DataFrame:
    return publish_views(
        spark.read.parquet(table_path(folder, "lore_records")),
        read_table(spark, folder, "lore_categories"),
        read_table(spark, folder, "category_icons"),
        read_table(spark, folder, "map_rings"),
        read_table(spark, folder, "star_toggles"),
        run_dir(spark, "publish_catalog_views"),
    )


def publish_bookmark_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every user's bookmarks page, made from the stored lists alone."""
    path = os.path.join(run_dir(spark, "publish_bookmark_pages"), "pages")
    snapshots, records = (read_table(spark, folder, name) for name in ("shelf_snapshots", "lore_records"))
    pages.shelf_pages(snapshots, records).write.parquet(path)
    return spark.read.parquet(path)


def recommend_records_to(toggles: DataFrame, records: DataFrame, out: str) -> DataFrame:
    """Suggest ten records to every user with a bookmark; store the trained model under ``out``."""
    spark = toggles.sparkSession
    marks = bookmarks.apply_toggles(toggles).select("user_id", "record_id")
    marks = marks.join(records.select(F.col("id").alias("record_id")), "record_id", "left_semi")
    marks_path = os.path.join(out, "marks")
    marks.write.parquet(marks_path)
    numbered, users, items = recommend.number_marks(spark.read.parquet(marks_path))
    if numbered.isEmpty():
        return spark.createDataFrame([], "user_id bigint, rank bigint, record_id string, score double")
    numbered_path = os.path.join(out, "numbered")
    numbered.write.parquet(numbered_path)
    numbered = spark.read.parquet(numbered_path)
    model = recommend.fit_bookmarks(numbered)
    model.save(os.path.join(out, "model"))
    found = recommend.suggest(model, numbered).join(users, "user").join(items, "item")
    return found.select("user_id", "rank", "record_id", "score")


def recommend_records(spark: SparkSession, folder: str) -> DataFrame:
    toggles, records = (read_table(spark, folder, name) for name in ("star_toggles", "lore_records"))
    return recommend_records_to(toggles, records, run_dir(spark, "recommend_records"))


def harmonise_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Write the records table with one spelling per tag."""
    path = os.path.join(run_dir(spark, "harmonise_tags"), "records")
    tags.harmonise_tags(read_table(spark, folder, "lore_records")).write.parquet(path)
    return spark.read.parquet(path)
