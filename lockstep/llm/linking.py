"""Linking similar items that share hash buckets, without listing all pairs of a bucket.

Hash schemes put similar items into common buckets. A bucket may hold a large group of near copies, so
pairing all its members is out of the question. Instead, every member is first compared with its bucket's
leader (the smallest id), and the links found that way form components. Where members are left outside the first
component of their bucket, one of them is drawn as a further leader and compared with the members of other components, and so on.
Each leader costs one comparison per member, and components that resemble each other soon grow together. Only when few
members are left are these compared with all members of other components. Two similar items in one bucket thus always end in one
component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.llm import text as tx
from lockstep.session import store


def components(links: DataFrame) -> DataFrame:
    """(id, label) of every item in ``links`` (a, b); the label is the smallest id it is linked to, directly or through others.

    Each round merges every item into the neighbour that comes first in a random order, drawn anew by round, or rather into the one that this
    neighbour merges into, and keeps only the links between merged items. Stars vanish in one round, and chains lose a fixed share of their links in each.
    """
    steps: list[DataFrame] = []
    while not steps or not links.isEmpty():
        rank = lambda end, turn=len(steps): F.struct(F.xxhash64(F.lit(turn), end).alias("rank"), F.col(end).alias("item"))
        ends = links.select(F.explode(F.array(*[F.struct(F.col(x).alias("id"), F.least(rank("a"), rank("b")).alias("first")) for x in "ab"])).alias("x"))
        nearest = store(ends.groupBy("x.id").agg(F.min("x.first").alias("first")).select("id", F.col("first.item").alias("into")), "nearest")
        merged = store(nearest.join(nearest.select(F.col("id").alias("into"), F.col("into").alias("next")), "into").select("id", F.col("next").alias("into")), "merged")
        for end in "ab":
            links = links.join(merged.withColumnRenamed("id", end), end).drop(end).withColumnRenamed("into", end)
        links = store(links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links-left")
        steps.append(merged)
    labels = steps[0].withColumnRenamed("into", "label")
    for merged in steps[1:]:
        labels = labels.join(merged.withColumnRenamed("id", "label"), "label", "left").select("id", F.coalesce("into", "label").alias("label"))
    labels = store(labels, "labels")
    smallest = labels.groupBy("label").agg(F.min("id").alias("smallest"))
    return store(labels.join(smallest, "label").select("id", F.col("smallest").alias("label")), "components")


def link_buckets(members: DataFrame, verify: Callable[[DataFrame], DataFrame], size_ratio: float, max_leaders: int = 12) -> DataFrame:
    """(id, label) of every item that is similar to another one.

    ``members`` has (id, size, bucket), an item standing in several buckets; ``verify`` gets distinct pairs
    (a, b) and returns those that are similar. Pairs whose sizes differ by more than ``size_ratio`` can't be. The work is linear in the
    size of a bucket unless many members of it resemble no leader: after ``max_leaders``, or four in a row that brought little, the rest is compared in pairs.
    """
    close = lambda x, y: F.least(x, y) >= F.lit(size_ratio) * F.greatest(x, y)
    leaders = members.groupBy("bucket").agg(F.min("id").alias("head"), F.max("id").alias("last")).filter("head < last").select("bucket", "head")
    shared = store(members.join(leaders.hint("shuffle_hash"), "bucket"), "buckets")
    stars = shared.filter("id <> head").select(F.col("head").alias("a"), F.col("id").alias("b"))
    labels = components(store(verify(stars.distinct()), "links"))
    shared, before, idle = shared.drop("head"), None, 0

    for turn in range(1, max_leaders + 1):
        own = shared.join(labels, "id", "left").select("bucket", "id", "size", F.coalesce("label", "id").alias("label"))
        first = own.groupBy("bucket").agg(F.min("label").alias("first"), F.max("label").alias("last")).filter("first < last").select("bucket", "first")
        own = store(own.join(first.hint("shuffle_hash"), "bucket"), "labelled")
        shared, strays = own.select("bucket", "id", "size"), own.filter("label <> first")
        by_bucket = own.groupBy("bucket").agg(F.count("*").alias("n"), F.count_if(F.col("label") != F.col("first")).alias("strays"))
        n, pairs = by_bucket.agg(F.sum("n"), F.sum(F.col("n") * F.col("strays"))).first()
        idle = idle + 1 if before and pairs > 0.7 * before else 0
        last, before = not n or pairs <= 4 * n or turn == max_leaders or idle == 4, pairs
        others = strays.select("bucket", F.struct(F.xxhash64(F.lit(turn), "id"), "id", "size", "label").alias("x"))
        if not last:
            others = others.groupBy("bucket").agg(F.min("x").alias("x"))
        rest = others.select("bucket", F.col("x.id").alias("x"), F.col("x.size").alias("x_size"), F.col("x.label").alias("x_label")).join(own, "bucket")
        rest = rest.filter((F.col("label") != F.col("x_label")) & close(F.col("size"), F.col("x_size")))
        more = store(verify(rest.select(F.least("id", "x").alias("a"), F.greatest("id", "x").alias("b")).distinct()), "more-links")
        if not more.isEmpty():
            labels = components(labels.filter("id <> label").select(F.col("label").alias("a"), F.col("id").alias("b")).union(more))
        if last:
            return labels


#: The most members of a bucket that are compared with each other in one piece.
PIECE = 2000
#: Small pieces are compared together, up to about so many pairs and bytes, as many texts take less time together than one by one.
PAIRS_AT_ONCE, BYTES_AT_ONCE = 200_000, 16 << 20
#: Hashes of buckets are dealt into so many parts, each with so many bits in a bitmap.
PARTS, PART_BITS = 4096, 16384
#: Hashes that a task holds before it passes them on.
HASHES_AT_ONCE = 4_000_000


def forest(x: np.ndarray, y: np.ndarray, root: list[int]) -> np.ndarray:
    """Which of the links (``x``, ``y``) join two trees of ``root``, taken in order; ``root`` is updated."""
    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i
    joins = np.zeros(len(x), bool)
    for k, (a, b) in enumerate(zip(x.tolist(), y.tolist(), strict=True)):
        a, b = top(a), top(b)
        if a != b:
            root[a], joins[k] = b, True
    return joins


def links_within(rows: pa.Table, likeness: Callable, similar: Callable) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers (x, y) of links that join all similar items of each ``piece`` of ``rows``, which is sorted by it.

    Items of one ``label`` are linked already. The likeliest pairs are compared first, as pairs that are joined through others need no comparison.
    """
    starts = tx.starts_of_runs(rows["piece"].to_numpy())
    ends = np.repeat(np.append(starts[1:], len(rows)), np.diff(starts, append=len(rows)))
    own, label = (np.unique(rows[c].to_numpy(), return_inverse=True)[1] for c in ("id", "label"))
    later = ends - np.arange(len(rows)) - 1  # rows of the same piece that follow
    pairs, at = [], 0
    while at < len(rows):
        to = max(at + 1, int(np.searchsorted(np.cumsum(later[at:]), 100_000)) + at)
        x = np.repeat(np.arange(at, to), later[at:to])
        y = x + 1 + np.arange(len(x)) - np.repeat(np.cumsum(later[at:to]) - later[at:to], later[at:to])
        new = label[x] != label[y]
        x, y = x[new], y[new]
        alike = likeness(rows, x, y)
        pairs.append((x[alike > 0], y[alike > 0], alike[alike > 0]))
        at = to
    x, y, alike = (np.concatenate(c) for c in zip(*pairs, strict=True))
    _, once = np.unique(np.minimum(own[x], own[y]) * len(rows) + np.maximum(own[x], own[y]), return_index=True)
    once = once[np.argsort(-alike[once], kind="stable")]
    x, y, found = x[once], y[once], []
    labels = int(label.max(initial=-1)) + 1
    root = list(range(labels))
    for turn in range(4):
        trial = list(root)
        tried = forest(label[x], label[y], trial) if turn < 3 else np.ones(len(x), bool)
        good = np.flatnonzero(tried)[similar(rows, x[tried], y[tried])]
        good = good[forest(label[x[good]], label[y[good]], root)]
        found.append((x[good], y[good]))
        tops = np.arange(labels)
        up = np.array(root, np.int64)
        while (tops != up[tops]).any():
            tops = up[tops]
        left = ~tried & (tops[label[x]] != tops[label[y]])
        x, y = x[left], y[left]
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def compare_pieces(pieces: DataFrame, contents: DataFrame, likeness: Callable, similar: Callable) -> DataFrame:
    """Links (a, b) between similar items that stand in one piece; ``pieces`` has (piece, band, id, label)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: pa.Table) -> pa.RecordBatch:
            x, y = links_within(rows, likeness, similar)
            return pa.RecordBatch.from_arrays([rows["id"].take(pa.array(i)).combine_chunks() for i in (x, y)], ["a", "b"])
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            sizes = np.diff(tx.starts_of_runs(held["piece"].to_numpy()), append=len(held))
            if (sizes ** 2).sum() < PAIRS_AT_ONCE and held.nbytes < BYTES_AT_ONCE:
                continue
            whole = int(tx.starts_of_runs(held["piece"].to_numpy())[-1]) if len(held) else 0  # the last piece may go on
            if whole:
                yield links(held.slice(0, whole).combine_chunks())
                held = held.slice(whole)
        if held is not None and len(held):
            yield links(held.combine_chunks())

    spark = pieces.sparkSession
    tasks = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = contents.join(pieces, "id").repartition(tasks, "piece").sortWithinPartitions("piece")
    kind = pieces.schema["id"].dataType.simpleString()
    return tx.small_batches(rows).mapInArrow(run, f"a {kind}, b {kind}")


def mark_possible(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` with a column ``possible``: true if their values in the columns of ``keys`` stand in ``keys``, and for a few others.

    Every task looks them up in a bitmap of up to 64 million bits, so an exact join that follows needn't shuffle all ``rows``.
    """
    of = F.xxhash64(*keys.columns)
    word, bit = F.shiftrightunsigned(of, 44), of.bitwiseAND(63).cast("int")
    bits = keys.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    found = rows.withColumn("_word", word).join(F.broadcast(bits), "_word", "left")
    return found.select(*rows.columns, F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False)).alias("possible"))


def possible_matches(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` whose values in the columns of ``keys`` stand in ``keys``, and a few others; see :func:`mark_possible`."""
    return mark_possible(rows, keys).filter("possible").drop("possible")


def possible_members(items: DataFrame, keys: str) -> DataFrame:
    """A row (band, bucket and the other columns of ``items``) for each number in the array ``keys``, if another item may have it in the same place.

    Most numbers stand in one item only. Tasks exchange 44 bits of each, packed by the thousand, to tell which occur more than once,
    and then look theirs up in a bitmap of 64 million bits. So only few rows are made that have no match.
    """
    def buckets(batch: pa.RecordBatch) -> tuple[np.ndarray, int]:
        column = batch.column(batch.schema.get_field_index(keys))
        numbers = column.flatten().to_numpy().view(np.uint64)
        bands = len(numbers) // max(1, len(column))
        return tx.mix(numbers ^ np.tile(tx.mix(np.arange(bands, dtype=np.uint64)), len(column))), bands

    def pack(held: list[np.ndarray]) -> pa.RecordBatch:
        hashes = np.sort(np.concatenate(held) >> np.uint64(20))
        third = np.zeros(len(hashes), bool)
        third[2:] = hashes[2:] == hashes[:-2]  # two of a kind tell as much as more
        hashes = hashes[~third]
        ends = np.searchsorted(hashes, np.arange(PARTS + 1, dtype=np.uint64) << np.uint64(32))
        packed = pa.Array.from_buffers(pa.binary(), PARTS, [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(hashes.astype(np.uint32))])
        return pa.RecordBatch.from_arrays([pa.array(np.arange(PARTS, dtype=np.int32)), packed], ["part", "hashes"])

    def exchange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(buckets(batch)[0])
            n += len(held[-1])
            if n > HASHES_AT_ONCE:
                yield pack(held)
                held, n = [], 0
        if n:
            yield pack(held)

    def repeated(rows: pa.Table) -> pa.Table:
        hashes = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in rows["hashes"]]))
        bits = np.zeros(PART_BITS, bool)
        bits[hashes[1:][hashes[1:] == hashes[:-1]] // (2**32 // PART_BITS)] = True
        return pa.table({"part": rows["part"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()])})

    packed = items.select(keys).mapInArrow(exchange, "part int, hashes binary").filter("length(hashes) > 0")
    found = packed.groupBy("part").applyInArrow(repeated, "part int, bits binary").collect()
    bitmap = np.zeros((PARTS, PART_BITS // 8), np.uint8)
    for row in found:
        bitmap[row.part] = np.frombuffer(row.bits, np.uint8)
    shared = items.sparkSession.sparkContext.broadcast(bitmap.ravel())
    others = [c for c in items.columns if c != keys]

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket, bands = buckets(batch)
            bit = bucket >> np.uint64(64 - (PARTS * PART_BITS - 1).bit_length())
            at = np.flatnonzero(shared.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
            rows = pa.array(at // max(1, bands))
            yield pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(c)).take(rows) for c in others),
                                              pa.array((at % max(1, bands)).astype(np.int32)), pa.array(bucket[at].view(np.int64))], [*others, "band", "bucket"])

    kinds = [f"`{c}` {items.schema[c].dataType.simpleString()}" for c in others]
    return items.mapInArrow(members, ", ".join([*kinds, "band int", "bucket bigint"]))


def shared_buckets(members: DataFrame) -> DataFrame:
    """(bucket, band, id, n) of ``members`` (id, band, bucket and whatever tells apart rows of one id) in buckets of ``n`` > 1 members.

    Of buckets with the same members, that of the first band is kept. So two items always meet in the first band in which they agree.
    Where most buckets have one member, :func:`possible_members` leaves most of these out beforehand.
    """
    row = [c for c in members.columns if c not in ("band", "bucket")]
    who = [F.sum(F.shiftright(F.xxhash64(F.lit(seed), *row), 24)).alias(f"who_{seed}") for seed in (0, 1)]
    buckets = members.groupBy("band", "bucket").agg(F.count("*").alias("n"), *who).filter("n > 1")
    kept = buckets.groupBy("n", "who_0", "who_1").agg(F.min(F.struct("band", "bucket")).alias("x")).select("x.bucket", "x.band", "n")
    return store(members.select("id", "bucket", "band").join(kept, ["bucket", "band"]), "buckets")


def link_contents(shared: DataFrame, contents: DataFrame, likeness: Callable, similar: Callable, piece: int = PIECE) -> DataFrame:
    """(id, label) of every item that is similar to another one in a bucket, directly or through others; the label is the smallest such id.

    ``shared`` comes from :func:`shared_buckets`, ``contents`` has a row per id. Both functions get a table of contents and the row numbers of pairs:
    ``likeness`` returns a number per pair, 0 if the two can't be similar or agree in a band before ``band``, and ``similar`` whether they are.

    Members are compared where they meet, in tasks that hold one piece of a bucket at a time. A larger bucket is cut into pieces that have a few members
    in common, so that a group of near copies grows together at once. Then only members outside the bucket's largest component are
    compared with the other pieces.
    """
    pick = lambda seed, n: F.pmod(F.xxhash64(F.lit(seed), "id"), n)
    cuts = F.ceil(F.col("n") / piece)
    everywhere = lambda n: F.sequence(F.lit(0).cast("bigint"), n - 1)
    common = (cuts > 1) & (pick(2, F.greatest(F.lit(1), F.floor(F.col("n") / 8))) == 0)
    parts = F.explode(F.when(common, everywhere(cuts)).otherwise(F.array(pick(3, cuts)))).alias("part")
    pieces = shared.select("bucket", "band", "id", parts).select(F.xxhash64("bucket", "part").alias("piece"), "band", "id", F.col("id").alias("label"))
    labels = components(store(compare_pieces(pieces, contents, likeness, similar), "links"))

    large = shared.filter(F.col("n") > piece)
    if large.isEmpty():
        return labels
    large = store(large.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id")), "large-buckets")
    sizes = large.groupBy("bucket", "label").agg(F.count("*").alias("size"))
    main = sizes.groupBy("bucket").agg(F.max_by("label", F.struct("size", "label")).alias("main"), (F.sum("size") - F.max("size")).alias("strays")).filter("strays > 0")
    large = large.join(main, "bucket")
    rows = F.ceil(F.col("strays") / piece)
    grid = lambda x, y: large.select("bucket", "band", "id", "label", "main", x.alias("x"), "n", "strays").select("*", y.alias("y"))
    strays = grid(pick(4, rows), F.explode(everywhere(cuts))).filter("label <> main")
    others = grid(F.explode(everywhere(rows)), pick(3, cuts))
    pieces = strays.union(others).select(F.xxhash64("bucket", "x", "y").alias("piece"), "band", "id", "label").distinct()
    more = store(compare_pieces(pieces, contents, likeness, similar), "more-links")
    if more.isEmpty():
        return labels
    return components(labels.filter("id <> label").select(F.col("label").alias("a"), F.col("id").alias("b")).union(more))
