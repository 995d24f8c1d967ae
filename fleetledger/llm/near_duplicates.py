"""Near-duplicate texts by MinHash on word shingles.

One hash per shingle fills all bins of a signature at once; optimal
densification lends values to empty bins.  Documents whose signatures agree
in a band meet in a bucket.  A bucket proposes star-shaped edges, from a
centre to its members, instead of all pairs, and every edge is confirmed on
the full shingle sets.  No bucket may then be left that spans components
uncompared: members outside a bucket's largest component meet all others in
cells of two blocks of members.  A cell holds the shingles of both and returns
only the links that join components, not all pairs.  Where outsiders are very
many, the members meet by their rarest shingles instead, which loses no pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.llm.components import connected_components
from fleetledger.llm.shingles import BINS, band_keys, digest, shingle_sets, signatures
from fleetledger.sources.storage import cut_lineage

#: Members of a bucket with more of them outside its largest component meet by rare shingles, not all with all.
OUTSIDERS = 4096
#: Members on each side of a cell.
BLOCK = 1024
_BATCH = 512


def shingle_features(text: str, width: int) -> Column:
    """Struct of n_shingles, digest of the set, band keys and a sketch of one byte per bin."""

    def build(texts: pa.Array) -> pa.Array:
        counts, digests, bands, sketches, batch = [], [], [], [], []

        def flush():
            found = signatures(batch)
            bands.append(band_keys(found))
            sketches.extend(row.tobytes() for row in (found & np.uint64(255)).astype(np.uint8))
            batch.clear()

        for shingles in shingle_sets(texts, width):
            counts.append(len(shingles))
            digests.append(digest(shingles))
            batch.append(shingles)
            if len(batch) == _BATCH:
                flush()
        flush()
        keys = np.concatenate(bands)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]),
                                         pa.array(keys.ravel()))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), lists,
                                           pa.array(sketches, pa.binary())],
                                          names=["n_shingles", "digest", "bands", "sketch"])

    return F.arrow_udf(build, "n_shingles long, digest binary, bands array<long>, sketch binary")(text)


def _may_be_similar(percent: int) -> callable:
    """Whether two sketches allow the wanted similarity, with five standard errors to spare."""
    share = percent / 100
    least = BINS * (share - 5 * (share * (1 - share) / BINS) ** 0.5)

    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        left, right = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, BINS) for x in (a, b))
        return pa.array((left == right).sum(1) >= least)

    return F.arrow_udf(compare, "boolean")


def _are_similar(width: int, percent: int) -> callable:
    """Whether two whole texts have 100 * intersection >= percent * union of their shingle sets."""

    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(shingle_sets(a, width), shingle_sets(b, width)):
            common = len(np.intersect1d(x, y, assume_unique=True))
            found.append(common > 0 and 100 * common >= percent * (len(x) + len(y) - common))
        return pa.array(found, pa.bool_())

    return F.arrow_udf(compare, "boolean")


def _with_both(pairs: DataFrame, rows: DataFrame, value: str) -> DataFrame:
    """Attach ``value`` of both nodes of each pair."""
    for side in ("a", "b"):
        pairs = pairs.join(rows.select(F.col("node").alias(side), F.col(value).alias(f"{value}_{side}")), side)
    return pairs


def _stars(meeting: DataFrame) -> DataFrame:
    """Distinct pairs (a < b) from the centre of each band's buckets to the other members."""
    members = meeting.select("node", F.explode("bands").alias("bucket"))
    centres = members.groupBy("bucket").agg(F.min_by("node", F.xxhash64("node")).alias("centre"))
    return members.join(centres, "bucket").where("node <> centre").select(
        F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()


def _crossing(members: DataFrame) -> DataFrame:
    """Rows of (node, bucket, component) whose bucket spans components.

    Adds ``size`` of the bucket, ``main``, its largest component, and ``outside``, the number of members of others.
    """
    buckets = members.groupBy("bucket", "component").count().groupBy("bucket").agg(
        F.sum("count").alias("size"), F.max(F.struct("count", "component"))["component"].alias("main"),
        (F.sum("count") - F.max("count")).alias("outside")).where("outside > 0")
    return members.join(buckets, "bucket")


def _short_shingles(width: int) -> callable:
    """The shingle set of a whole text as sorted 32-bit hashes, one after another."""
    def build(texts: pa.Array) -> pa.Array:
        return pa.array([(x >> np.uint64(32)).astype(np.uint32).tobytes() for x in shingle_sets(texts, width)], pa.binary())

    return F.arrow_udf(build, "binary")


def _cell_links(percent: int) -> callable:
    """Pairs of similar members that join the components which meet in a cell of two blocks.

    A pair counts only if no earlier one joined its components already, so a
    cell returns fewer pairs than it has members.  They are confirmed on full
    sets later, as short hashes may coincide.
    """
    def side(block: pa.Scalar) -> tuple:
        rows = block.values
        sets = [np.frombuffer(x, np.uint32) for x in rows.field("shingles").to_pylist()]
        return rows.field("node"), rows.field("component").to_numpy(zero_copy_only=False), sets

    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        ends, found = [0], []
        for x, y in zip(left, right):
            (a, of_a, mine), (b, of_b, others) = side(x), side(y)
            sizes = np.array([len(s) for s in others])
            starts = np.cumsum(sizes) - sizes
            _, ids = np.unique(np.concatenate([*mine, *others]), return_inverse=True)
            held, inside, at, links = ids[-sizes.sum():], np.zeros(ids.max() + 1, bool), 0, []
            of_a, of_b = of_a.copy(), of_b.copy()
            for i, own in enumerate(mine):
                part = ids[at:at + len(own)]
                at += len(own)
                inside[part] = True
                common = np.add.reduceat(inside[held], starts, dtype=np.int64)
                inside[part] = False
                alike = np.flatnonzero((100 * common >= percent * (len(own) + sizes - common)) & (of_b != of_a[i]))
                while len(alike):
                    links.append((i, alike[0]))
                    joined = of_b[alike[0]]
                    of_a[of_a == joined] = of_b[of_b == joined] = of_a[i]
                    alike = alike[of_b[alike] != of_a[i]]
            i, j = np.array(links, np.int64).reshape(-1, 2).T
            found.append(pa.StructArray.from_arrays([a.take(pa.array(i)), b.take(pa.array(j))], names=["a", "b"]))
            ends.append(ends[-1] + len(i))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.concat_arrays(found))

    return compare


def _missing_links(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Distinct pairs (a < b) that link the components of a bucket, where any members do."""
    key = texts.schema["node"].dataType.simpleString()
    sets = texts.join(members.select("node").distinct(), "node", "left_semi").select("node", _short_shingles(width)("text").alias("shingles"))
    rows = members.join(cut_lineage(sets), "node")
    block = F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / BLOCK))

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("bucket", block.alias("block")).agg(F.collect_list(F.struct("node", "component", "shingles")).alias(name)).drop("block")

    cells = blocks(rows.where("component <> main"), "left").join(blocks(rows, "right"), "bucket")
    links = F.arrow_udf(_cell_links(percent), f"array<struct<a: {key}, b: {key}>>")
    pairs = cells.select(F.explode(links("left", "right")).alias("pair"))
    return pairs.select(F.least("pair.a", "pair.b").alias("a"), F.greatest("pair.a", "pair.b").alias("b")).distinct()


def _rare_buckets(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Buckets (node, bucket) of single shingles in which any two texts of the wanted similarity meet.

    All texts order their shingles alike, the rarest first.  Similar sets then
    share one of the first ``100 - percent`` % and one more, so no pair is lost.
    """
    def build(texts: pa.Array) -> pa.Array:
        return pa.array([x.view(np.int64) for x in shingle_sets(texts, width)], pa.list_(pa.int64()))

    shingles = cut_lineage(texts.select("node", F.xxhash64("text").alias("text_key"), F.arrow_udf(build, "array<long>")("text").alias("found"))
                           .distinct().select("node", "text_key", F.size("found").alias("size"), F.explode("found").alias("bucket")))
    known = shingles.groupBy("bucket").count()
    order = Window.partitionBy("node", "text_key").orderBy("count", "bucket")
    return shingles.join(known, "bucket").withColumn("place", F.row_number().over(order)).where(
        (F.col("count") > 1) & (100 * (F.col("place") - 1) <= (100 - percent) * F.col("size"))).select("node", "bucket").distinct()


def find_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a similarity of at least ``percent`` %.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable by
    links), kept (doc_id = component_id) and text_key (a hash of the text),
    one row per input row.  Equal
    sets link at once; a text without words, or a null text, links with
    nothing.  Rows that share a doc_id go by their own texts.  A row without
    doc_id gets its text's component, if that has any, and is not kept.
    """
    features = cut_lineage(docs.select("doc_id", F.xxhash64("text").alias("text_key"), shingle_features("text", width).alias("f"))
                           .select("doc_id", "text_key", "f.*"))
    alike = features.where("n_shingles > 0").groupBy("digest").agg(
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "bands", "sketch"))).alias("first"))
    classes = cut_lineage(alike.where("first is not null").select(
        "digest", F.col("first.doc_id").alias("node"), "first.bands", "first.sketch"))

    met = classes.select("node", F.explode("bands").alias("bucket")).distinct()
    shared = met.groupBy("bucket").count().where("count > 1").select("bucket")
    nodes = cut_lineage(met.join(shared, "bucket").select("node").distinct())
    meeting = cut_lineage(classes.join(nodes, "node").select("node", "bands", "sketch"))
    texts = cut_lineage(docs.select(F.col("doc_id").alias("node"), "text").join(nodes, "node", "left_semi"))

    def hopeful(pairs: DataFrame) -> DataFrame:
        return _with_both(pairs, meeting, "sketch").where(_may_be_similar(percent)("sketch_a", "sketch_b")).select("a", "b")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return cut_lineage(_with_both(pairs, texts, "text").where(
            _are_similar(width, percent)("text_a", "text_b")).select("a", "b"))

    def labelled(rows: DataFrame) -> DataFrame:
        return rows.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))

    def link(crossing: DataFrame) -> None:
        nonlocal groups
        found = confirmed(_missing_links(crossing, texts, width, percent))
        if not found.isEmpty():
            groups = connected_components(groups.toDF("a", "b").unionByName(found))

    groups = connected_components(confirmed(hopeful(_stars(meeting))))
    members = meeting.select("node", F.explode("bands").alias("bucket"))
    crossing = cut_lineage(_crossing(labelled(members)))
    link(crossing.where(F.col("outside") <= OUTSIDERS))
    crowd = cut_lineage(crossing.where(F.col("outside") > OUTSIDERS).select("node").distinct())
    if not crowd.isEmpty():
        rare = _rare_buckets(texts.join(crowd, "node", "left_semi"), width, percent)
        link(cut_lineage(_crossing(labelled(rare))))

    named = classes.select("digest", "node").join(groups, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return features.select("doc_id", "n_shingles", "digest", "text_key").join(named, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"), "text_key")
