"""Near-duplicate documents: a grouped prefix join on word shingles.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.8. If all shingles are put in one fixed order, two
such sets share a shingle among the first fifth of each. Documents with the
same size and the same first fifth form one group; groups are compared through
the shingles they share; then the members of those groups are compared, first
on small bit maps that can only overrate a similarity, and at last on their
whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylark.llm import wordbytes as wb
from skylark.llm.components import connected, rooted
from skylark.llm.storage import saved

SHINGLE = 5
PERCENT = 80
# Bytes of text that are cut into words at once.
READ_BYTES = 1 << 19
# Bytes of text whose shingle sets are sorted and passed on at once.
SET_BYTES = 1 << 20
# Sets that one comparison holds; larger buckets are compared block by block.
BLOCK_SETS = 4096
# Pairs whose bit maps are compared at once.
PAIRS = 1 << 18
# Bits of the filter that picks the texts to read again.
FILTER_BITS = 1 << 24
# Shingles that are put last in the order because many documents have them.
COMMON = 500_000


def _sets(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The shingle sets of all texts; words are found in less text at once, as that takes 30 times its size."""
    owners, shingles, first = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    for texts in wb.slices(part, "text", READ_BYTES):
        raw, offsets = wb.utf8(texts.column("text"))
        owner, found = wb.shingle_sets(wb.find_words(wb.LOWER[raw], offsets), texts.num_rows, SHINGLE)
        owners.append(owner + first)
        shingles.append(found)
        first += texts.num_rows
    return np.concatenate(owners), np.concatenate(shingles)


def common_shingles(docs: DataFrame, most: int = COMMON, often: int = 8) -> np.ndarray:
    """The most frequent shingles, the most frequent one last, counted over all documents.

    Each few megabytes of text report the shingles found in at least ``often``
    documents there. The result only decides the order of shingles, which may
    be any order as long as every document uses the same one.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in wb.slices(batch, "text"):
                values, n = np.unique(_sets(part)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values[n >= often].view(np.int64)), pa.array(n[n >= often])], ["shingle", "n"])

    found = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = found.orderBy(F.desc("n"), "shingle").limit(most).toPandas()
    return rows["shingle"].to_numpy(dtype=np.int64).view(np.uint64)[::-1].copy()


def _bitmaps(n: np.ndarray, shingles: np.ndarray) -> pa.Array:
    """Per set, the parity of its shingles in each of 256 bins, or for large sets 2 to 4 times as many as it has shingles.

    Every shingle that only one of two sets has changes one bit, so the bits in
    which two maps differ are never more than the shingles in which the sets do.
    """
    words = 1 << np.ceil(np.log2(np.maximum(n, 128) / 32)).astype(np.int64)
    first = np.cumsum(words) - words
    bins = shingles & np.repeat(words * 64 - 1, n).astype(np.uint64)
    cell = np.repeat(first, n) * 64 + bins.astype(np.int64)
    odd = np.bincount(cell, minlength=int(words.sum()) * 64).astype(np.uint8) & 1
    offsets = np.concatenate(([0], np.cumsum(words * 8))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(offsets), pa.py_buffer(np.packbits(odd, bitorder="little"))])


def _set_ids(n: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """One hash per set."""
    with np.errstate(over="ignore"):
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(wb.mix(shingles), dtype=np.uint64)))
        ends = np.cumsum(n)
        return wb.mix(total[ends] - total[ends - n] + n.astype(np.uint64)).view(np.int64)


def signatures(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """key, set size, a hash of the set, its first shingles in the common order, its bit map."""
    order = np.argsort(common)
    shared = docs.sparkSession.sparkContext.broadcast((common[order], order + 1))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, ranks = shared.value
        for batch in batches:
            for part in wb.slices(batch, "text", SET_BYTES):
                owner, shingles = _sets(part)
                n = np.bincount(owner, minlength=part.num_rows)
                late = np.zeros(len(shingles), dtype=np.int64)
                if len(values):
                    near = np.minimum(np.searchsorted(values, shingles), len(values) - 1)
                    late = np.where(values[near] == shingles, ranks[near], 0)
                by = np.lexsort((shingles, late, owner))
                place = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
                first = place < np.repeat(n - (PERCENT * n + 99) // 100 + 1, n)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(n), pa.array(_set_ids(n, shingles)),
                     wb.arrays(owner[first], shingles[by][first].view(np.int64), part.num_rows), _bitmaps(n, shingles)],
                    ["key", "n", "set_id", "prefix", "bits"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(sign, f"key {kind}, n long, set_id long, prefix array<long>, bits binary")


def buckets(signed: DataFrame) -> DataFrame:
    """Sets that must be compared: (bucket, set_id, n), where ``bucket`` is a struct.

    Groups of like size that share a shingle among their first ones meet in the
    bucket of the smallest group that has this shingle, unless their sizes and
    the places of the shingle rule a link out. Near copies share many shingles
    but few such smallest groups, so a set is in few buckets.
    """
    grouped = signed.where("n > 0").withColumn("group", F.xxhash64("n", "prefix"))
    members = grouped.select("group", "set_id", "n").distinct()
    # If a shingle is the first that two linked sets share, all they share is in the rest of either set.
    # ``both`` is how large the two sets can then be together.
    both = F.floor((100 + PERCENT) * (F.col("n") - F.col("place")) / PERCENT)
    shingles = (grouped.dropDuplicates(["group"]).select("group", "n", F.posexplode("prefix").alias("place", "shingle"))
                .select("shingle", "group", "n", both.alias("both")))
    in_reach = "(groups > 2 or groups = 2 and total <= low)"
    repeated = (shingles.groupBy("shingle").agg(F.count("*").alias("groups"), F.sum("n").alias("total"), F.min("both").alias("low"))
                .where(in_reach).select("shingle"))
    # Linked sets differ in size by a quarter at most: they are in one size class or in neighbouring
    # ones. Each group is at home in its class and visits the next where sets of that size are in reach.
    ratio = 100 / PERCENT + 1e-9
    size = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(ratio))).cast("int")
    places = F.explode(F.array(F.struct(size.alias("size"), F.lit(1).alias("home")),
                               F.struct((size + 1).alias("size"), F.lit(0).alias("home"))))
    shared = saved(shingles.join(repeated, "shingle").select("shingle", "group", "n", "both", places.alias("at"))
                   .select("shingle", "group", "n", "both", "at.*")
                   .where((F.col("home") == 1) | (F.col("n") + F.pow(F.lit(ratio), "size") - 1 <= F.col("both"))), "shared-shingles")
    meeting = (shared.groupBy("shingle", "size")
               .agg(F.min("group").alias("first"), F.count("*").alias("groups"), F.sum("home").alias("at_home"), F.sum("n").alias("total"),
                    F.min("both").alias("low"), F.min("n").alias("smallest"), F.max(F.col("both") - F.col("n")).alias("reach"))
               .where(f"at_home > 0 and {in_reach}")
               .select("shingle", "size", "first", "smallest", "reach"))
    pairs = (shared.join(meeting, ["shingle", "size"]).where("n + smallest <= both and n <= reach")
             .select("first", "size", "group").distinct())
    alone = members.groupBy("group").count().where("count > 1").select(F.col("group").alias("first"), F.lit(-1).alias("size"), "group")
    return (pairs.unionByName(alone).join(members, "group")
            .select(F.struct("first", "size").alias("bucket"), "set_id", "n"))


def in_blocks(members: DataFrame, block_sets: int = BLOCK_SETS) -> DataFrame:
    """``members`` with a ``block``: large buckets are cut into parts, and every two parts meet in one block."""
    parts = (members.groupBy("bucket").count().where(F.col("count") > block_sets)
             .select("bucket", F.ceil(2 * F.col("count") / block_sets).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    return (members.join(parts, "bucket", "left").withColumn("part", F.coalesce(part, F.lit(0))).withColumn("other", other)
            .select("set_id", "n", F.struct("bucket", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y")).alias("block")))


def _likely(block: np.ndarray, n: np.ndarray, label: np.ndarray, maps: pa.Array, partner: str) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one block, of different labels, whose bit maps allow a link. Rows come sorted by block and size.

    ``partner``: for each row "all" rows before it that it may be linked with, or only the "first" or the "nearest" one.
    """
    words = (np.diff(np.frombuffer(maps.buffers()[1], np.int32)[maps.offset:maps.offset + len(maps) + 1]) // 8).astype(np.int64)
    least = np.minimum.reduceat(words, np.flatnonzero(np.diff(block, prepend=-1)))[block]
    last = np.searchsorted(block * (1 << 40) + n, block * (1 << 40) + n * 100 // PERCENT, side="right")
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for width in np.unique(least):
        rows = np.flatnonzero(least == width)
        bits = np.zeros((len(rows), width), np.uint64)
        for k, row in enumerate(rows):
            whole = np.frombuffer(maps[int(row)].as_buffer(), np.uint64)
            bits[k] = np.bitwise_xor.reduce(whole.reshape(-1, width), axis=0)
        size = last[rows] - rows - 1
        step = max(1, PAIRS // int(width))
        cut = np.searchsorted(np.cumsum(size), np.arange(0, size.sum() + step, step), side="left")
        for lo, hi in zip(np.append(0, cut), np.append(cut, len(rows))):
            here = size[lo:hi]
            a = np.repeat(np.arange(lo, hi), here)
            b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(here) - here, here)
            apart = label[rows[a]] != label[rows[b]]
            a, b = a[apart], b[apart]
            both = n[rows[a]] + n[rows[b]]
            differ = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1, dtype=np.int64)
            # Sets of `both` shingles together, `differ` of them in one set only, are linked
            # if 100 * (both - differ) / 2 >= PERCENT * (both + differ) / 2.
            near = differ * (100 + PERCENT) <= both * (100 - PERCENT)
            found.append((rows[a[near]], rows[b[near]]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a, b = np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])
    if partner != "all" and len(b):
        order = np.lexsort((a if partner == "first" else -a, b))
        keep = np.diff(b[order], prepend=-1) > 0
        a, b = a[order][keep], b[order][keep]
    return a, b


def likely_pairs(blocks: DataFrame, partner: str) -> DataFrame:
    """Pairs (a, b) of sets that may be linked, from rows (block, set_id, n, label, bits)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(rows: pa.Table) -> pa.RecordBatch:
            rows = rows.combine_chunks()
            ids, n, label = (rows.column(c).to_numpy() for c in ("set_id", "n", "label"))
            block = np.cumsum(np.diff(rows.column("block_id").to_numpy(), prepend=-1) != 0) - 1
            a, b = _likely(block, n, label, rows.column("bits").chunk(0), partner)
            return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if waiting is None else pa.concat_tables([waiting, rows])
            block = rows.column("block_id").to_numpy()
            ends = np.flatnonzero(np.diff(block)) + 1
            whole = int(ends[-1]) if len(ends) else 0  # the last block may go on in the next batch
            if whole:
                yield pairs(rows.slice(0, whole))
            waiting = rows.slice(whole)
        if waiting is not None and waiting.num_rows:
            yield pairs(waiting)

    dealt = (blocks.withColumnRenamed("block", "block_id").repartition("block_id")
             .sortWithinPartitions("block_id", "n", "set_id").select("block_id", "set_id", "n", "label", "bits"))
    return dealt.mapInArrow(compare, "a long, b long").distinct()


def _filter_of(keys: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """A bit map of bounded size that has every hash in ``keys``, and some others."""
    bit = F.pmod("hash", F.lit(bits))
    rows = (keys.select(F.shiftright(bit, 6).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(hash, {bits}) & 63 as int))").alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    words = np.zeros(bits // 64, np.uint64)
    words[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return words


def verified(docs: DataFrame, signed: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets have the required similarity.

    Only one text of each set in question is read again; a filter of fixed size
    picks it before anything is shuffled.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    keys = signed.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min("key").alias("key"))
    chosen = docs.sparkSession.sparkContext.broadcast(_filter_of(keys.select(F.xxhash64("key").alias("hash"))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch.column("hash").to_numpy() % FILTER_BITS
            here = (chosen.value[bit >> 6] >> (bit & 63).astype(np.uint64)) & np.uint64(1)
            for part in wb.slices(batch.filter(pa.array(here.astype(bool))), "text", SET_BYTES):
                owner, shingles = _sets(part)
                n = np.bincount(owner, minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_set_ids(n, shingles)), wb.arrays(owner, shingles.view(np.int64), part.num_rows)], ["set_id", "shingles"])

    sets = docs.select("text", F.xxhash64("key").alias("hash")).mapInArrow(read, "set_id long, shingles array<long>")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = batch.column("x"), batch.column("y")
            linked = []
            for i in range(batch.num_rows):
                p, q = x[i].values.to_numpy(), y[i].values.to_numpy()
                common = len(p) + len(q) - len(np.union1d(p, q))
                linked.append(100 * common >= PERCENT * (len(p) + len(q) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    both = (pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b"))
    return both.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_shingles`` and ``component_id``, the smallest key reachable by links.

    Texts with fewer than five words have their word sequence as their one
    shingle. Null and empty texts have none and are linked with nothing, so
    their component is their own key. Repeated rows are copies of each other; a
    null key never names a component unless all its members' keys are null.

    Copies of one set count once. The first passes link each set with one likely
    partner per bucket that is in another component, which joins up families of
    near copies; the last pass checks every likely pair that is still in two
    components. So every link between different components is found without
    listing all pairs of a family.
    """
    docs = docs.select(F.col(key).alias("key"), F.col("text").cast("string").alias("text"))
    signed = saved(signatures(docs, common_shingles(docs)), "signatures")
    bits = signed.where("n > 0").select("set_id", "bits").dropDuplicates(["set_id"])
    blocks = saved(in_blocks(buckets(signed)).withColumn("block", F.xxhash64("block")), "blocks")
    nodes = signed.where("n > 0").groupBy(F.col("set_id").alias("node")).agg(F.min("key").alias("label"))
    links = saved(verified(docs, signed, saved(likely_pairs(
        blocks.withColumn("label", F.col("set_id")).join(bits, "set_id"), "first"), "pairs")), "links")
    for partner in ("nearest", "first", "all"):
        # What is joined up already stays so: the next pass adds its links to these.
        roots = rooted(links)
        labelled = (blocks.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
                    .select("block", "set_id", "n", F.coalesce("root", "set_id").alias("label")))
        # Most blocks now hold one component and have nothing more to tell.
        open_blocks = labelled.groupBy("block").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("block")
        blocks = saved(labelled.join(open_blocks, "block").select("block", "set_id", "n", "label"), "blocks")
        pairs = saved(likely_pairs(blocks.join(bits, "set_id"), partner), "pairs")
        links = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
        if pairs.isEmpty():  # no set has a likely partner in another component, whichever is asked for
            break
        links = links.unionByName(saved(verified(docs, signed, pairs), "links"))
        blocks = blocks.drop("label")
    found = connected(nodes, links)
    return (signed.join(found, (signed["set_id"] == found["node"]) & (signed["n"] > 0), "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("label", "key").alias("component_id")))


def keep_first(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each component of near copies, the one with the smallest key.

    Rows are told apart by key and text, so different texts that repeat a key
    all stay unless they are near copies. Of rows that repeat both, one stays.
    Rows without a key come last in a component. Rows without words are near
    copies of nothing.
    """
    name = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.xxhash64(F.col("text").cast("string")).alias("text_hash"))
    # One struct beside the columns of ``docs``, whatever their names are.
    rows = docs.select(name.alias("name"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    found = near_duplicates(rows.select("name", F.col("row.text").alias("text")), "name")
    first = found.where(F.col("name") == F.col("component_id")).select("name").distinct()
    return rows.join(first, "name", "left_semi").dropDuplicates(["name"]).select("row.*")
