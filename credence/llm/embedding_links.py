"""Link near-duplicate embeddings by NN-descent.

Every vector keeps a short list of its nearest neighbours. The lists start
from groups of vectors on the same side of random planes and improve by the
rule that a neighbour's neighbour is likely a neighbour: the members of each
list are compared with one another and with those that list its owner. There
are so many sets of planes that two vectors at the threshold most likely share
a side. An audit then compares vectors with all others until it has seen enough
that have links. While links are missing it asks for another round of planes;
it never draws a vector twice, so at worst all have been compared with all.

Links at or above the threshold connect vectors to components. The lists only
steer the search: a list full of near copies has no room for a link to another
group, so every comparison also reports links enough to connect all that it
found linked. At last every component is compared within itself, block by
block, to count its links: only counts leave the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credence.llm.groups import connected_groups
from credence.session import materialize, run_folder

NEIGHBOURS = 8
# Sets of planes at least; more planes need more sets.
MIN_TABLES = 12
# Vectors compared with one another at once, and how many one side of the planes should hold.
BLOCK = 512
SIDE = 128
# Vectors with links that an audit wants to see, and how many it compares with all others at once.
AUDITED = 200
DRAWN = 4096
WANTED_RECALL = 0.99


def unit_vectors(vectors: pa.Array) -> list[bytes | None]:
    """Each vector at length one as raw doubles; None where it is null, zero or not finite throughout."""
    units = []
    for values in vectors.to_pylist():
        if not values or any(v is None for v in values):
            units.append(None)
            continue
        vector = np.array(values, dtype=np.float64)
        largest = np.abs(vector).max()
        if not np.isfinite(largest) or largest == 0:
            units.append(None)
            continue
        vector = vector / largest
        units.append((vector / np.sqrt(vector @ vector) + 0.0).tobytes())
    return units


def _matrix(units: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(units.to_pylist()), dtype=np.float64).reshape(len(units), -1)


def _units(vectors: DataFrame) -> DataFrame:
    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(unit_vectors(batch.column("vector")), pa.binary())], ["id", "unit"])

    return vectors.mapInArrow(scale, f"id {vectors.schema['id'].dataType.simpleString()}, unit binary")


def spanning_links(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends of links that connect whatever the symmetric matrix ``near`` connects; each row is a first end once at most."""
    left, ends = near.any(axis=1), [np.zeros((2, 0), dtype=np.int64)]
    while left.any():
        reached = np.array([left.argmax()])
        left[reached] = False
        while len(reached):
            open_links = near[reached] & left
            new = np.flatnonzero(open_links.any(axis=0))
            ends.append(np.stack((new, reached[open_links[:, new].argmax(axis=0)])))
            left[new] = False
            reached = new
    first, second = np.concatenate(ends, axis=1)
    return first, second


def _nearest(ids: pa.Array, units: pa.Array, threshold: float) -> pa.RecordBatch:
    """``v, u, cosine, joins`` for a small group: each vector's NEIGHBOURS nearest others, and (``joins``) its spanning links."""
    cosines = (matrix := _matrix(units)) @ matrix.T
    np.fill_diagonal(cosines, -2)
    k = min(NEIGHBOURS, len(ids) - 1)
    near = np.argpartition(-cosines, k - 1, axis=1)[:, :k] if k > 0 else np.zeros((len(ids), 0), dtype=np.int64)
    first, second = spanning_links(cosines >= threshold)
    rows, others = np.concatenate((np.repeat(np.arange(len(ids)), near.shape[1]), first)), np.concatenate((near.ravel(), second))
    columns = [ids.take(pa.array(rows)), ids.take(pa.array(others)), pa.array(cosines[rows, others]), pa.array(np.arange(len(rows)) >= near.size)]
    return pa.RecordBatch.from_arrays(columns, ["v", "u", "cosine", "joins"])


def _near_in_groups(members: DataFrame, id_type: str, threshold: float) -> DataFrame:
    """``v, u, cosine, joins`` of near members within each group (``key, id, unit``); groups are small."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.RecordBatch | None = None
        for batch in batches:
            if rest is not None:
                batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
            keys = batch.column("key").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist()]
            for start, end in zip(cuts, cuts[1:]):
                yield _nearest(batch.column("id").slice(start, end - start), batch.column("unit").slice(start, end - start), threshold)
            rest = batch.slice(cuts[-1])
        if rest is not None:
            yield _nearest(rest.column("id"), rest.column("unit"), threshold)

    ordered = members.select("key", "id", "unit").repartition("key").sortWithinPartitions("key")
    return ordered.mapInArrow(compare, f"v {id_type}, u {id_type}, cosine double, joins boolean")


def _best(lists: DataFrame) -> DataFrame:
    """The NEIGHBOURS best of each vector's proposed neighbours (``listed``), and all links that join groups."""
    by_nearness = Window.partitionBy("v").orderBy(F.col("cosine").desc(), "u")
    distinct = lists.groupBy("v", "u").agg(F.max("cosine").alias("cosine"), F.max("joins").alias("joins"))
    return distinct.withColumn("listed", F.row_number().over(by_nearness) <= NEIGHBOURS).where("listed or joins")


def tables_needed(planes: int, threshold: float) -> int:
    """Sets of ``planes`` random planes after which two vectors at the threshold share a side with WANTED_RECALL."""
    chance = (1 - np.arccos(np.clip(threshold, -0.99, 1)) / np.pi) ** planes
    return max(MIN_TABLES, int(np.ceil(np.log(1 - WANTED_RECALL) / np.log1p(-chance)))) if chance < 1 else MIN_TABLES


def _same_sides(vectors: DataFrame, n: int, round_no: int, id_type: str, threshold: float) -> DataFrame:
    """Neighbours among vectors on the same side of random planes, for several sets of planes."""
    planes = max(0, int(np.ceil(np.log2(max(n, 1) / SIDE))))
    tables = tables_needed(planes, threshold)

    def side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch.column("unit")).to_numpy()
            for size in np.unique(sizes):  # vectors of different lengths never meet
                rows = batch.filter(pa.array(sizes == size))
                normals = np.random.default_rng([round_no, int(size)]).standard_normal((size // 8, tables * planes))
                signs = (_matrix(rows.column("unit")) @ normals > 0).reshape(rows.num_rows, tables, planes)
                code = signs @ (1 << np.arange(planes)) if planes else np.zeros((rows.num_rows, tables), dtype=np.int64)
                code = (code * tables + np.arange(tables)) * 100_003 + size
                sides = pa.FixedSizeListArray.from_arrays(pa.array(code.astype(np.int64).ravel()), tables).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([rows.column("id"), sides], ["id", "sides"])

    coded = vectors.select("id", "unit").mapInArrow(side, f"id {id_type}, sides array<long>").select("id", F.explode("sides").alias("side"))
    coded = materialize(coded, run_folder(vectors.sparkSession, "vector-sides"))
    # A crowded side is dealt into blocks; the lists' own neighbours bridge them later.
    sizes = coded.groupBy("side").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    dealt = coded.join(sizes, "side").withColumn("key", F.xxhash64("side", F.pmod(F.xxhash64("id", F.lit(round_no)), "blocks")))
    return _near_in_groups(dealt.join(vectors, "id"), id_type, threshold)


def _neighbours_of_neighbours(lists: DataFrame, vectors: DataFrame, id_type: str, threshold: float) -> DataFrame:
    """Compare the members of each list, its owner, and those that list the owner."""
    lists = lists.where("listed")
    listing = lists.select(F.col("u").alias("owner"), F.col("v").alias("id"))
    many = listing.groupBy("owner").agg(F.ceil(F.count(F.lit(1)) / (BLOCK // 8)).alias("blocks"))
    # Vectors that very many others list meet those in several blocks.
    blocks = F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1)
    own = lists.select(F.col("v").alias("owner"), F.explode(F.array("u", "v")).alias("id")).distinct()
    own = own.join(many, "owner", "left").select("owner", "id", F.explode(blocks).alias("block"))
    listing = listing.join(many, "owner").select("owner", "id", F.pmod(F.xxhash64("id"), "blocks").alias("block"))
    members = own.unionByName(listing).distinct().select("id", F.xxhash64("owner", "block").alias("key"))
    return _near_in_groups(members.join(vectors, "id"), id_type, threshold)


def _links_of(sample: pa.Table, placed: DataFrame, threshold: float, id_type: str) -> DataFrame:
    """``v, u, inside`` for the links of the sampled vectors with all others: one per group and batch, ``inside`` if it is v's own group."""
    parts = {}
    for size in pc.unique(lengths := pc.binary_length(sample["unit"])).to_pylist():
        chosen = sample.filter(pc.equal(lengths, size)).combine_chunks()
        parts[size] = (chosen["id"].combine_chunks(), chosen["group"].combine_chunks(), _matrix(chosen["unit"]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(k, BLOCK) for k in range(0, whole.num_rows, BLOCK)):
                for size, (ids, own, matrix) in parts.items():
                    rows = batch.filter(pc.equal(pc.binary_length(batch.column("unit")), size))
                    if not rows.num_rows:
                        continue
                    near = _matrix(rows.column("unit")) @ matrix.T >= threshold
                    itself = pc.fill_null(pc.index_in(rows.column("id"), value_set=ids), -1).to_numpy()
                    near[np.flatnonzero(itself >= 0), itself[itself >= 0]] = False
                    row, drawn = np.nonzero(near)
                    groups = rows.column("group").dictionary_encode()
                    code = groups.indices.to_numpy()[row]
                    _, firsts = np.unique(drawn * len(groups.dictionary) + code, return_index=True)
                    row, drawn = pa.array(row[firsts]), pa.array(drawn[firsts])
                    inside = pc.equal(rows.column("group").take(row), own.take(drawn))
                    yield pa.RecordBatch.from_arrays([ids.take(drawn), rows.column("id").take(row), inside], ["v", "u", "inside"])

    return placed.select("id", "unit", "group").mapInArrow(compare, f"v {id_type}, u {id_type}, inside boolean")


def _audit(placed: DataFrame, after: int | None, threshold: float, id_type: str) -> tuple[float, DataFrame | None, int | None]:
    """Share of vectors with links whose links all stay in their ``group``, the links that do not, and where drawing ended.

    Draws in the order of ``place``, behind ``after``, until AUDITED vectors
    with links were seen; the end is None once every vector was drawn.
    """
    linked, whole, missing = 0, 0, None
    while linked < AUDITED:
        left = placed if after is None else placed.where(F.col("place") > after)
        sample = left.orderBy("place").limit(DRAWN).toArrow()
        if sample.num_rows:
            links = materialize(_links_of(sample, placed, threshold, id_type), run_folder(placed.sparkSession, "audited-links"))
            seen = links.groupBy("v").agg(F.min("inside").alias("whole"))
            n, n_whole = seen.agg(F.count(F.lit(1)), F.count(F.when(F.col("whole"), 1))).first()
            linked, whole = linked + n, whole + n_whole
            if n_whole < n:
                outside = links.where("not inside").select(F.col("v").alias("a"), F.col("u").alias("b"))
                missing = outside if missing is None else missing.unionByName(outside)
            after = sample["place"][-1].as_py()
        if sample.num_rows < DRAWN:
            after = None
            break
    return whole / linked if linked else 1.0, missing, after


def _links_within(components: DataFrame, threshold: float, id_type: str) -> DataFrame:
    """``id, n``: how many vectors of its component each one links with, copies counted."""
    sizes = components.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = components.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = placed.select("group", "block", "id", "unit", "copies", every)
    low, high = F.least("block", "other"), F.greatest("block", "other")
    pairs = pairs.withColumn("key", F.xxhash64("group", low, high)).withColumn("is_low", F.col("block") == low).withColumn("same", low == high)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if rest is not None:
                batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
            keys = batch.column("key").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist()]
            for start, end in zip(cuts, cuts[1:]):
                yield from counted(batch.slice(start, end - start))
            rest = batch.slice(cuts[-1])
        if rest is not None:
            yield from counted(rest)

    def counted(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        matrix, copies = _matrix(rows.column("unit")), rows.column("copies").to_numpy()
        near = matrix @ matrix.T >= threshold
        np.fill_diagonal(near, False)
        if not rows.column("same")[0].as_py():
            low = rows.column("is_low").to_numpy(zero_copy_only=False)
            near &= low[:, None] != low
        yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(near @ copies)], ["id", "n"])

    ordered = pairs.select("key", "id", "unit", "copies", "is_low", "same").repartition("key").sortWithinPartitions("key")
    return ordered.mapInArrow(count, f"id {id_type}, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _grouped(links: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``id, group`` after ``links`` (``a, b``) are added to earlier groups."""
    if groups is not None:
        links = links.unionByName(groups.select(F.col("group").alias("a"), F.col("id").alias("b")))
    return materialize(connected_groups(links), run_folder(links.sparkSession, "vector-groups"))


def link_embeddings(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col, n_links, component_id`` for each vector.

    Two vectors are linked when their cosine is at least ``threshold``, in
    double precision. ``component_id`` is the smallest id that links reach.
    Null and zero vectors, those with null or non-finite components, and
    vectors of different lengths link with nothing. Equal vectors count one
    by one but are compared once.
    """
    spark = vectors.sparkSession
    id_type = vectors.schema[id_col].dataType.simpleString()
    units = _units(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")))
    units = materialize(units.withColumn("copy_key", F.sha2("unit", 256)), run_folder(spark, "unit-vectors"))
    first = F.min(F.struct("id", "unit")).alias("first")
    distinct = units.where("unit is not null").groupBy("copy_key").agg(first, F.count(F.lit(1)).alias("copies"))
    distinct = materialize(distinct.select("copy_key", "first.*", "copies"), run_folder(spark, "distinct-vectors"))
    compared, n = distinct.select("id", "unit"), distinct.count()

    lists = groups = drawn = None
    for round_no in count():
        near = _same_sides(compared, n, round_no, id_type, threshold)
        lists = materialize(_best(near if lists is None else near.unionByName(lists.drop("listed"))), run_folder(spark, "neighbours"))
        better = _neighbours_of_neighbours(lists, compared, id_type, threshold)
        lists = materialize(_best(better.unionByName(lists.drop("listed"))), run_folder(spark, "neighbours"))
        links = lists.where(F.col("cosine") >= threshold).select(F.col("v").alias("a"), F.col("u").alias("b"))
        groups = _grouped(links, groups)
        placed = compared.join(groups, "id", "left").select("id", "unit", F.coalesce("group", "id").alias("group"), F.xxhash64("id").alias("place"))
        placed = materialize(placed, run_folder(spark, "placed-vectors"))
        recall, missing, drawn = _audit(placed, drawn, threshold, id_type)
        if missing is not None:
            groups = _grouped(missing, groups)
        if recall >= WANTED_RECALL or drawn is None:
            break

    counts = _links_within(groups.join(distinct, "id"), threshold, id_type)
    by_copy = distinct.select("copy_key", "id", "copies").join(groups, "id", "left").join(counts, "id", "left")
    by_copy = by_copy.select(
        "copy_key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("group", "id").alias("component_id")
    )
    return units.select("id", "copy_key").join(by_copy, "copy_key", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
