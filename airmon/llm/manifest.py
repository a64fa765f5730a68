"""A tamper-proof manifest of a table: hash trees kept as append-only logs of their nodes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from airmon.operators.joins import join_null_safe
from airmon.tables import new_work_dir

#: Nodes that become one node of the next level.
FAN = 3
#: Levels that one builder completes; its log has half as many nodes again as leaves.
LEVELS = 7
DIGEST = 64


def record_digest(columns: list[str | Column]) -> Column:
    """The SHA-256 of the columns' values: each its length in bytes, a colon and its text; ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)).cast("binary"), 256)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back; the schema is stated, as an empty table leaves no file."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ranked(leaves: DataFrame, path: str) -> DataFrame:
    """Add ``rank`` (from 0) in the leaf's group by ``place``, then ``digest``, and ``total``, the group's size.

    The rows are sorted over all tasks and stored; the rank is that within the task's
    part of the group plus the sizes of the parts before.
    """
    order = ["group", "place", "digest"]
    part = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), path)
    sizes = part.groupBy("group", "part").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    whole = Window.partitionBy("group")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("group", "part", "first", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"),
                         F.sum("size").over(whole).alias("total"))
    return join_null_safe(part, sizes, ["group", "part"], null_safe=["group"]).select(
        "group", (F.col("row") - F.col("first") + F.col("before")).alias("rank"), "total", "digest", "kept")


def log_position(level: int, index: int, leaves: int) -> int:
    """Where the node ``index`` of ``level`` stands in the log of a tree over ``leaves``.

    A node follows all nodes that end before it begins, and its own subtree.  A level has one
    node for each complete run of ``FAN ** level`` leaves before it.
    """
    begin = index * FAN ** level
    inside = min(begin + FAN ** level, leaves) - begin
    position, size = -1, 1
    while size <= begin or size <= FAN ** level:
        position += begin // size
        if size <= FAN ** level:
            position += -(-inside // size)
        size *= FAN
    return position


def height(leaves: int) -> int:
    """Levels above the leaves until one node remains."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FAN), levels + 1
    return levels


def completed_nodes(digests: list[str], levels: int) -> Iterator[str]:
    """The digests of all nodes over the leaves, each as soon as its last child is complete."""
    open_runs: list[list[str]] = [[] for _ in range(levels + 1)]

    def add(level: int, digest: str) -> Iterator[str]:
        yield digest
        open_runs[level].append(digest)
        if len(open_runs[level]) == FAN and level < levels:
            yield from close(level)

    def close(level: int) -> Iterator[str]:
        run = "".join(open_runs[level])
        open_runs[level].clear()
        yield from add(level + 1, sha256(run.encode()).hexdigest())

    for digest in digests:
        yield from add(0, digest)
    for level in range(levels):
        if open_runs[level]:
            yield from close(level)


def sibling_paths(log: str, leaves: int, levels: int) -> list[tuple[list[str], list[str]]]:
    """For every leaf the digests left and right of its path, joined for each level from the leaf up."""
    paths: list[tuple[list[str], list[str]]] = [([], [])]
    for level in reversed(range(levels)):
        size = -(-leaves // FAN ** level)
        at = [DIGEST * log_position(level, i, leaves) for i in range(size)]
        nodes = [log[a:a + DIGEST] for a in at]
        below = []
        for i in range(size):
            first = i - i % FAN
            left, right = paths[i // FAN]
            below.append((["".join(nodes[first:i]), *left], ["".join(nodes[i + 1:first + FAN]), *right]))
        paths = below
    return paths


def built_log(digests: pa.Array, total: pa.Array) -> pa.Array:
    """The log of each builder: all nodes over its leaves, up to the group's last node or ``LEVELS``."""
    return pa.array(["".join(completed_nodes(own.values.to_pylist(), levels_of(n.as_py())))
                     for own, n in zip(digests, total)], pa.string())


def levels_of(total: int) -> int:
    """Levels that a builder completes in a group of ``total`` leaves."""
    return min(height(total), LEVELS)


def write_logs(leaves: DataFrame, path: str) -> list[DataFrame]:
    """Build the trees over ranked leaves, one for each group, and write their logs under ``path``.

    A builder takes ``FAN ** LEVELS`` leaves from a multiple of that number on, so that its
    last node is a node of the whole tree.  The last nodes of a larger group are the leaves
    of builders one storey higher.
    """
    span = FAN ** LEVELS
    log = F.arrow_udf(built_log, "string")
    storeys = []
    while True:
        rows = F.sort_array(F.collect_list(F.struct("rank", "digest", "kept")))
        built = leaves.groupBy("group", F.floor(F.col("rank") / span).alias("builder")).agg(
            rows.alias("rows"), F.first("total").alias("total"))
        storeys.append(stored(built.withColumn("log", log("rows.digest", "total")), f"{path}/storey={len(storeys)}"))
        above = storeys[-1].where(F.col("total") > span)
        if above.isEmpty():
            return storeys
        leaves = above.select("group", F.col("builder").alias("rank"), F.ceil(F.col("total") / span).alias("total"),
                              F.right("log", F.lit(DIGEST)).alias("digest"), F.lit(None).cast("string").alias("kept"))


def last_nodes(storeys: list[DataFrame]) -> DataFrame:
    """The one node that remains of every group: ``group, digest``."""
    tops = [s.where(F.col("total") <= FAN ** LEVELS).select("group", F.right("log", F.lit(DIGEST)).alias("digest"))
            for s in storeys]
    return reduce(DataFrame.union, tops)


def read_paths(storeys: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf with the siblings on its way up, read from the logs.

    ``above`` continues the way from the last node of each group: ``group, subroot, root, left,
    right``.  Returns these columns with ``digest`` and ``kept`` for each leaf.
    """
    ways = ["subroot", "root", "left", "right"]
    # Of builders that complete their group the way goes on above it, else one storey higher.
    found = above.withColumn("rank", F.lit(-1).cast("long"))
    for number in reversed(range(len(storeys))):
        storey = storeys[number].withColumn("rank", F.when(F.col("total") > FAN ** LEVELS, F.col("builder")).otherwise(-1))
        joined = join_null_safe(storey, found.select("group", "rank", *ways), ["group", "rank"], null_safe=["group"])
        kept = storey.schema["rows"].dataType.elementType["kept"].dataType

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    one = {name: batch[name][row] for name in batch.schema.names}
                    rows, left, right = one["rows"].values, one["left"].as_py(), one["right"].as_py()
                    paths = sibling_paths(one["log"].as_py(), len(rows), levels_of(one["total"].as_py()))
                    columns = {"group": pa.repeat(one["group"], len(rows)), "rank": rows.field("rank"),
                               "digest": rows.field("digest"), "kept": rows.field("kept"),
                               "subroot": pa.repeat(one["subroot"], len(rows)), "root": pa.repeat(one["root"], len(rows)),
                               "left": pa.array([own + left for own, _ in paths], pa.list_(pa.string())),
                               "right": pa.array([own + right for _, own in paths], pa.list_(pa.string()))}
                    yield pa.RecordBatch.from_pydict(columns)

        schema = StructType([storey.schema["group"], StructField("rank", LongType()), StructField("digest", StringType()),
                             StructField("kept", kept), *found.select(ways).schema])
        paths = joined.select("group", "rows", "total", "log", *ways).mapInArrow(run, schema)
        found = paths if not number else paths.unionByName(above.withColumn("rank", F.lit(-1).cast("long")), True)
    return found.drop("rank")


def manifest(records: DataFrame, columns: list[str], group: str, order: str, keep: list[str], path: str) -> DataFrame:
    """Hash every record into one root and give each the siblings that prove its place under it.

    A leaf is the :func:`record_digest` of ``columns``.  Within each ``group`` the leaves ascend
    by ``order``; of every ``FAN`` consecutive nodes (fewer in the last run) the joined digests
    are hashed into one of the next level, until the group's ``subroot`` remains.  The subroots,
    ascending by ``group``, give ``root`` alike.  The nodes are written to the new folder
    ``path`` in the order in which they are completed, so a node's place follows from its number.

    Returns ``leaf, subroot, root, left, right`` and the columns ``keep`` for each record.  ``left``
    and ``right`` hold the joined digests beside its way up, level by level; see :func:`folded`.
    Null groups and orders come first, each null group row in the same group; repeated rows are
    leaves of their own; null and empty texts differ; an empty table has no rows and no root.
    """
    leaves = records.select(F.col(group).alias("group"), F.col(order).alias("place"), record_digest(columns).alias("digest"),
                            F.struct(*keep).alias("kept"))
    trees = write_logs(ranked(leaves, f"{path}/leaves"), f"{path}/records")
    subroots = last_nodes(trees).select(F.lit(0).alias("group"), F.col("group").alias("place"), "digest",
                                        F.struct("group").alias("kept"))
    top = write_logs(ranked(subroots, f"{path}/subroots"), f"{path}/groups")
    end = last_nodes(top).select("group", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"),
                                 F.array().cast("array<string>").alias("left"), F.array().cast("array<string>").alias("right"))
    above = read_paths(top, end).select(F.col("kept.group").alias("group"), F.col("digest").alias("subroot"), "root",
                                        "left", "right")
    found = read_paths(trees, stored(above, f"{path}/above"))
    return found.select(*(F.col(f"kept.`{name}`") for name in keep), F.col("digest").alias("leaf"), "subroot", "root",
                        "left", "right")


def folded(leaf: Column) -> Column:
    """The root that a leaf gives with the siblings ``left`` and ``right`` of :func:`manifest`."""
    return F.reduce(F.arrays_zip("left", "right"), leaf, lambda node, beside: F.sha2(
        F.concat(beside["left"], node, beside["right"]).cast("binary"), 256))


def siblings() -> Column:
    """All siblings of :func:`manifest` joined, level by level and from left to right."""
    return F.array_join(F.zip_with("left", "right", lambda left, right: F.concat(left, right)), "")
