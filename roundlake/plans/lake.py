"""Lake replication jobs: manifests, missing files, sync and sizing.

Object listings are tables of ``(store, key, size, modified_at)``.  The lake
stores keys under ``lakehouse/<layer>/...``; the mirror keeps the same layout
under ``matches/<layer>/...``.  Files are matched by layer, table folder and
file name only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundlake.functions.lake_keys import is_replicated, key_file_name, key_layer, key_table_dir
from roundlake.sources.lakehouse import Lakehouse
from roundlake.sources.tables import LAKE_OBJECTS, read_table

MANIFEST_COLUMNS = ("path", "layer", "table_dir", "file_name", "length")
MIRROR_ROOT = "matches"


def route_keys(objects: DataFrame) -> DataFrame:
    """Distinct ``(store, key)`` of replicated layers with layer, table folder and file name."""
    keys = objects.select("store", "key").distinct().where(is_replicated(F.col("key")))
    k = F.col("key")
    return keys.select(
        "store", "key", key_layer(k).alias("layer"), key_table_dir(k).alias("table_dir"), key_file_name(k).alias("file_name")
    )


def data_files(objects: DataFrame, store: str) -> DataFrame:
    """Manifest of one store's Parquet data files: one row per distinct key."""
    files = objects.where((F.col("store") == F.lit(store)) & F.col("key").endswith("parquet"))
    sized = files.groupBy("key").agg(F.max("size").alias("length"))
    k = F.col("key")
    return sized.where(is_replicated(k)).select(
        k.alias("path"), key_layer(k).alias("layer"), key_table_dir(k).alias("table_dir"),
        key_file_name(k).alias("file_name"), F.col("length").cast("long").alias("length"),
    )


def files_missing_from(source_manifest: DataFrame, destination_manifest: DataFrame) -> DataFrame:
    """Source files with no destination file of equal layer, table folder and file name."""
    present = destination_manifest.select("layer", "table_dir", "file_name").distinct()
    return source_manifest.join(present, on=["layer", "table_dir", "file_name"], how="left_anti").select(*MANIFEST_COLUMNS)


def mirror_key(layer: F.Column, table_dir: F.Column, file_name: F.Column, root: str = MIRROR_ROOT) -> F.Column:
    return F.concat(F.lit(root + "/"), layer, F.lit("/"), table_dir, file_name)


def sync_plan(missing: DataFrame, root: str = MIRROR_ROOT) -> DataFrame:
    """One copy per missing file: source path, destination key and length."""
    return missing.select(
        "path", mirror_key(F.col("layer"), F.col("table_dir"), F.col("file_name"), root).alias("mirror_key"), "length"
    )


def layer_sizes(objects: DataFrame) -> DataFrame:
    """Per store, layer and table folder: number of Parquet files and their bytes."""
    routed = route_keys(objects).where(F.col("file_name").endswith("parquet"))
    sizes = objects.groupBy("store", "key").agg(F.max("size").alias("size"))
    joined = routed.join(sizes, on=["store", "key"], how="inner")
    return joined.groupBy("store", "layer", "table_dir").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").cast("long").alias("bytes")
    )


# Jobs over a data folder -------------------------------------------------------------


def _objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LAKE_OBJECTS)


def lake_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze or silver Parquet file of the source lake, with layer, folder, name and size."""
    return data_files(_objects(spark, data_dir), "lake")


def lake_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of both stores in replicated layers, split into layer, table folder and file name."""
    return route_keys(_objects(spark, data_dir))


def missing_lake_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake data files the mirror lacks."""
    objects = _objects(spark, data_dir)
    return files_missing_from(data_files(objects, "lake"), data_files(objects, "mirror"))


def lake_layer_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """File count and bytes per store, layer and table folder."""
    return layer_sizes(_objects(spark, data_dir))


# Replication --------------------------------------------------------------------------

COPIED = "mirror_copies"


def copy_files(plan: DataFrame, source_root: str, destination_root: str, partitions: int | None = None) -> DataFrame:
    """Copy each planned file from ``source_root/path`` to ``destination_root/mirror_key``.

    The copies run on the executors, spread over tasks by a hash of the path
    (one file never splits, many files spread out).  Destination folders are
    created as needed; a retried task overwrites its partial copies.
    Returns the copied rows ``(path, mirror_key, length)``.
    """

    def copy(batches):
        import pyarrow.fs as pafs

        src_fs, src_base = pafs.FileSystem.from_uri(source_root)
        dst_fs, dst_base = pafs.FileSystem.from_uri(destination_root)
        for pdf in batches:
            for path, key in zip(pdf["path"], pdf["mirror_key"]):
                target = f"{dst_base.rstrip('/')}/{key}"
                dst_fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
                pafs.copy_files(
                    f"{src_base.rstrip('/')}/{path}", target,
                    source_filesystem=src_fs, destination_filesystem=dst_fs,
                )
            yield pdf[["path", "mirror_key", "length"]]

    spread = plan.repartition(partitions, "path") if partitions else plan.repartition("path")
    return spread.mapInPandas(copy, "path string, mirror_key string, length long")


def sync_lake(
    spark: SparkSession,
    objects: DataFrame,
    lake: Lakehouse,
    source_root: str,
    destination_root: str,
    mirror_root: str = MIRROR_ROOT,
) -> DataFrame:
    """Copy lake data files the mirror lacks and record them in the mirror's copy manifest.

    The mirror's files are its listing plus every copy recorded by earlier
    syncs, so running the sync again copies nothing; files only in the mirror
    are left alone.  Returns the files copied by this run.
    """
    mirror = data_files(objects, "mirror").select("layer", "table_dir", "file_name")
    if lake.exists("mirror", COPIED):
        copied_before = lake.read("mirror", COPIED)
        k = F.col("mirror_key")
        mirror = mirror.unionByName(
            copied_before.select(key_layer(k).alias("layer"), key_table_dir(k).alias("table_dir"), key_file_name(k).alias("file_name"))
        )
    missing = files_missing_from(data_files(objects, "lake"), mirror)
    copied = copy_files(sync_plan(missing, mirror_root), source_root, destination_root)
    run_id = F.lit(uuid.uuid4().hex)
    batch = copied.withColumn("sync_run", run_id)
    if lake.exists("mirror", COPIED):
        lake.append(batch, "mirror", COPIED)
    else:
        lake.create(batch, "mirror", COPIED)
    return lake.read("mirror", COPIED).where(F.col("sync_run") == run_id).select("path", "mirror_key", "length")


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers of newly found catalog matches and of lake files the mirror lacks."""
    from roundlake.plans.catalog import new_match_links

    links = new_match_links(spark, data_dir).select(F.lit(1).alias("link"), F.lit(0).alias("file"))
    files = missing_lake_files(spark, data_dir).select(F.lit(0).alias("link"), F.lit(1).alias("file"))
    return links.unionByName(files).agg(
        F.coalesce(F.sum("link"), F.lit(0)).cast("long").alias("new_links"),
        F.coalesce(F.sum("file"), F.lit(0)).cast("long").alias("new_files"),
    )


def lake_inventory(spark: SparkSession, root: str, store: str, prefix: str, pattern: str = "*") -> DataFrame:
    """List the files below ``root`` as a store listing ``(store, key, size, modified_at)``.

    Uses the ``binaryFile`` source with only path, length and modification
    time selected, so file contents are never read.  Keys are the paths
    relative to ``root``, prefixed with ``prefix`` (the store's top folder),
    matching the listing table the sync jobs read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .load(root)
        .select("path", "length", "modificationTime")
    )
    base = root.rstrip("/")
    relative = F.regexp_replace(F.col("path"), "^(?:file:)?" + _escape(base) + "/", "")
    return files.select(
        F.lit(store).alias("store"),
        F.concat(F.lit(prefix.rstrip("/") + "/"), relative).alias("key"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("modified_at"),
    )


def _escape(text: str) -> str:
    """Escape a literal for use inside a Java regular expression."""
    return "\\Q" + text.removeprefix("file:") + "\\E"
