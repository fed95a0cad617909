"""Near-duplicate documents by DartMinHash signatures.

A document is a weighted set of word shingles. Hashing throws darts at each
shingle's region, whose one side is the weight and whose other side is the
dart's rank; the darts depend on the shingle alone. Each dart belongs to one
coordinate of the signature, and the dart with the lowest rank in it is the
coordinate's value. Two documents agree in a coordinate with the probability
of their weighted Jaccard similarity. Only ranks up to a bound that suits the
document's total weight are looked at, so the cost hardly depends on the
length of the signature.

Documents that agree in a band of coordinates meet in a bucket. There they are
compared with the bucket's most connected document, then with the few that
this has not joined to the rest, never all with all. Where too many are left
for that, documents that share a rare shingle are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sparktally.llm.components import components
from sparktally.llm.storage import stored
from sparktally.llm.texts import Chunk, chunks, lowered, mix, runs, span_hashes
from sparktally.sources.readers import read_folder_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SIZE = 24, 5  # two texts with a similarity of 0.8 share a band with a chance of 0.9999
COORDINATES = BANDS * BAND_SIZE
FINER = 3  # coordinates by which a bucket is split where one round can't finish it
LEADS = 8  # members that a bucket compares with all others in one round
FILTER_BITS = 1 << 25
COUNTER_BITS = 20  # leading bits of a shingle's hash, by which shingles are counted


def shingles(chunk: Chunk, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts: ``(text, hash, occurrences)``, sorted by text.

    Words are runs of letters, digits and characters outside ASCII. A text of
    fewer than ``size`` words is one shingle; a text without words has none.
    """
    data = chunk.data
    none = np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    if not len(data):
        return none
    word = (data >= 128) | ((data >= ord("a")) & (data <= ord("z"))) | ((data >= ord("0")) & (data <= ord("9")))
    starts, ends = runs(word, chunk.offsets)
    kept = word[np.minimum(starts, len(data) - 1)] & (ends > starts)
    if not kept.any():
        return none
    hashes = span_hashes(data, starts[kept], ends[kept])
    first = np.searchsorted(starts[kept], chunk.offsets)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    left = first[1:][text] - np.arange(len(hashes))
    total = np.zeros(len(hashes), np.uint64)
    for step in range(size):
        more = np.flatnonzero(left > step)
        total[more] = mix(total[more] * np.uint64(0x9E3779B97F4A7C15) + hashes[more + step])
    whole = (left >= size) | (np.arange(len(hashes)) == first[:-1][text])
    order = np.lexsort((total[whole], text[whole]))
    text, total = text[whole][order], total[whole][order]
    new = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (total[1:] != total[:-1])])
    return text[new], total[new], np.diff(np.r_[new, len(text)])


def uniform(hashes: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1 from 64-bit hashes."""
    return ((hashes >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def poisson_table(mean: float) -> np.ndarray:
    """Chances of at most 0, 1, 2, ... darts where ``mean`` are expected."""
    counts = np.arange(1, int(mean + 12 * np.sqrt(mean) + 20))
    return np.minimum(np.cumsum(np.exp(np.r_[0, np.cumsum(np.log(mean / counts))] - mean)), 1)


def dart_signatures(owner: np.ndarray, elements: np.ndarray, weights: np.ndarray, count: int,
                    size: int = COORDINATES) -> np.ndarray:
    """A signature of ``size`` coordinates for each of ``count`` weighted sets.

    ``elements`` are 64-bit hashes, each with its set's number in ``owner`` and
    a positive weight. Sets without elements get zeros.
    """
    best = np.full(count * size, np.inf)
    values = np.zeros(count * size, np.uint32)
    # A region is cut into cells of weight one; darts above the weight, in the last cell, miss.
    cells = np.ceil(weights).astype(np.int64)
    which = np.repeat(np.arange(len(owner)), cells)
    level = np.arange(len(which)) - np.repeat(np.cumsum(cells) - cells, cells)
    seeds = mix(elements[which] + level.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    share, sets = weights[which] - level, owner[which]
    mass = np.bincount(owner, weights, count)
    limit = np.where(mass > 0, size * (np.log(size) + 3) / np.maximum(mass, 1e-9), 0)
    low, high = 0.0, 1 / 16
    while len(seeds):
        counts = np.searchsorted(poisson_table(high - low), uniform(mix(seeds ^ np.uint64(int(high * 16)))), "right")
        hit = np.repeat(np.arange(len(seeds)), counts)
        number = np.arange(len(hit)) - np.repeat(np.cumsum(counts) - counts, counts)
        darts = mix(seeds[hit] + mix(number.astype(np.uint64) * np.uint64(64) + np.uint64(int(np.log2(high * 16)) + 1)))
        inside = uniform(mix(darts + np.uint64(1))) < share[hit]
        hit, darts = hit[inside], darts[inside]
        ranks = low + uniform(mix(darts + np.uint64(2))) * (high - low)
        spots = sets[hit] * size + (darts % np.uint64(size)).astype(np.int64)
        order = np.lexsort((ranks, spots))
        lead = order[np.r_[True, spots[order][1:] != spots[order][:-1]][: len(order)]]
        lead = lead[ranks[lead] < best[spots[lead]]]
        best[spots[lead]], values[spots[lead]] = ranks[lead], (darts[lead] >> np.uint64(32)).astype(np.uint32)
        low, high = high, high * 2
        # Stop where the bound is reached and every coordinate has its dart.
        open_sets = (limit > low) | np.isinf(best.reshape(count, size)).any(1)
        more = open_sets[sets]
        seeds, share, sets = seeds[more], share[more], sets[more]
    return values.reshape(count, size)


def signature(text, weighted: bool = False):
    """Column with each text's signature, null if it has no words.

    A shingle weighs 1, or with ``weighted`` as much as it occurs.
    """

    @F.arrow_udf("array<int>")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [pa.array([], pa.list_(pa.int32()))]
            for chunk in chunks(lowered(batch)):
                owner, elements, times = shingles(chunk)
                count = len(chunk.offsets) - 1
                found = dart_signatures(owner, elements, times.astype(float) if weighted else np.ones(len(owner)), count)
                empty = np.bincount(owner, minlength=count) == 0
                offsets = pa.array(np.r_[0, np.cumsum(np.where(empty, 0, COORDINATES))], pa.int32())
                rows.append(pa.ListArray.from_arrays(offsets, pa.array(found[~empty].reshape(-1).view(np.int32)), mask=pa.array(empty)))
            yield pa.concat_arrays(rows)

    return sign(text)


def shingle_set(text):
    """Column with the hashes of each text's distinct shingles, as sorted 32-bit numbers."""

    @F.arrow_udf("binary")
    def collect(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for chunk in chunks(lowered(batch)):
                owner, elements, _ = shingles(chunk)
                first = np.searchsorted(owner, np.arange(len(chunk.offsets)))
                small = (elements >> np.uint64(32)).astype(np.uint32)
                rows += [np.unique(small[a:b]).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.array(rows, pa.binary())

    return collect(text)


@F.arrow_udf(DoubleType())
def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    """Shared part of two shingle sets."""
    found = []
    for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True):
        a, b = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
        both = np.sort(np.concatenate([a, b]))
        shared = int((both[1:] == both[:-1]).sum())
        found.append(shared / max(1, len(both) - shared))
    return pa.array(found, pa.float64())


def likely_in(ids: DataFrame, column: str):
    """Column that is true for all of ``ids (id)``, and for few other values of ``column`` while ids are few.

    The ids' hashes are marked in ``FILTER_BITS`` bits, which are all that
    comes to Spark's driver. With very many ids most values pass.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)) + 1
    marks = ids.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part"))
    bits = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for part, mark in marks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot"))).toLocalIterator():
        bits[part - 1] = np.frombuffer(mark, np.uint8)
    bits = bits.reshape(-1)

    @F.arrow_udf("boolean")
    def marked(slots: pa.Array) -> pa.Array:
        slots = np.asarray(slots)
        return pa.array((bits[slots >> 3] >> (slots & 7) & 1).astype(bool))

    return marked(F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)))


def shared_buckets(rows: DataFrame) -> DataFrame:
    """The rows of ``(id, bucket)`` whose bucket has other members, with its ``size``."""
    sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return rows.join(sizes, "bucket")


def most_connected(members: DataFrame) -> DataFrame:
    """The member of each bucket that shares most buckets: ``(bucket, lead)``."""
    weight = members.groupBy("id").agg(F.sum("size").alias("weight"))
    lead = F.max(F.struct("weight", (-F.col("id")).alias("id")))
    return members.join(weight, "id").groupBy("bucket").agg((-lead["id"]).alias("lead"))


def outsiders(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows ``(id, bucket, ...)`` with their ``group``; ``odd`` are those outside the bucket's largest group.

    Buckets whose members are all in one group are left out.
    """
    named = rows.join(groups, F.col("id") == F.col("node"), "left")
    named = named.withColumn("group", F.coalesce("component", "id")).drop("node", "component")
    shares = named.groupBy("bucket", "group").agg(F.count(F.lit(1)).alias("members"))
    largest = shares.groupBy("bucket").agg(F.max(F.struct("members", "group")).alias("most"), F.count(F.lit(1)).alias("groups"))
    largest = largest.where("groups > 1").select("bucket", F.col("most.group").alias("largest"))
    return named.join(largest, "bucket").withColumn("odd", F.col("group") != F.col("largest")).drop("largest")


def narrowed(rows: DataFrame, step: int) -> DataFrame:
    """The rows ``(id, bucket, odd, signature)`` of buckets that still have links to find.

    A bucket with more than ``LEADS`` odd members is split by further
    coordinates of the signatures: texts that are alike mostly stay together.
    """
    def open_buckets(rows: DataFrame) -> DataFrame:
        counts = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.count_if("odd").alias("left"))
        return rows.join(counts.where("size > 1 and left > 0"), "bucket")

    finer = [F.element_at("signature", F.lit(1 + (step + i) % COORDINATES)) for i in range(FINER)]
    bucket = F.when(F.col("left") > LEADS, F.xxhash64("bucket", *finer)).otherwise(F.col("bucket"))
    split = open_buckets(rows).select("id", bucket.alias("bucket"), "odd", "signature")
    return open_buckets(split).select("id", "bucket", "odd", "signature")


def least_agreement(least: float) -> int:
    """Coordinates in which two texts with a similarity of ``least`` agree, less four standard deviations.

    Chance puts one such pair in 20,000 below it.
    """
    return int(COORDINATES * least - 4 * (COORDINATES * least * (1 - least)) ** 0.5)


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """How many shingles of ``sets (shingles)`` have each value of the leading ``COUNTER_BITS``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("shingles").to_pylist()), np.uint32)
            slots, times = np.unique(values >> np.uint32(32 - COUNTER_BITS), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(times)], ["slot", "times"])

    found = sets.select("shingles").mapInArrow(count, "slot int, times long").groupBy("slot").agg(F.sum("times").alias("times")).toArrow()
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    counts[found["slot"].to_numpy()] = found["times"].to_numpy()
    return counts


def rare_shingles(sets: DataFrame, least: float) -> DataFrame:
    """The rarest shingles of each of ``sets (id, shingles)``: ``(id, bucket, size, room)``, the shingle being the bucket.

    With all shingles in one order, rare ones first, two sets share nothing
    before the first shingle that they share. So it must come early in both,
    or too little is left for a similarity of ``least``. ``room`` is the
    largest size of another set for which enough is left from this shingle on.
    """
    counts = shingle_counts(sets)
    part = least / (1 + least)  # of both sizes together, that similar sets share at least

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.empty(0, np.int64), np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0))]
            for name, packed in zip(batch.column("id").to_pylist(), batch.column("shingles").to_pylist(), strict=True):
                values = np.frombuffer(packed, np.uint32)
                times = counts[values >> np.uint32(32 - COUNTER_BITS)]
                order = np.argsort(times, kind="stable")[: int(len(values) * (1 - least) + 1e-6) + 1]
                room = (len(values) - np.arange(len(order))) / part - len(values) + 1e-6
                shared = times[order] > 1
                own = values[order][shared]
                found.append((np.full(len(own), name), own, np.full(len(own), len(values)), room[shared]))
            ids, own, sizes, rooms = (np.concatenate(column) for column in zip(*found, strict=True))
            columns = [pa.array(ids), pa.array(own.astype(np.int64)), pa.array(sizes), pa.array(rooms)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "bucket", "size", "room"])

    return sets.select("id", "shingles").mapInArrow(pick, "id long, bucket long, size long, room double")


def parted_pairs(sets: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """Pairs ``(a, b)`` of ``sets (id, shingles)`` in different groups; none with a similarity of ``least`` is missing."""
    rows = stored(outsiders(rare_shingles(sets, least), groups), "rare")
    larger = rows.toDF(*(f"other_{name}" if name != "bucket" else name for name in rows.columns))
    ordered = F.struct("size", "id") < F.struct("other_size", "other_id")
    fits = ordered & (F.col("other_size") <= F.col("room")) & (F.col("size") <= F.col("other_room")) & (F.col("group") != F.col("other_group"))
    smaller = rows.where("size <= room")
    # The members of a bucket's largest group never meet each other.
    pairs = smaller.where("odd").join(larger, "bucket").where(fits)
    pairs = pairs.union(smaller.where("not odd").join(larger.where("other_odd"), "bucket").where(fits))
    return pairs.select(F.col("id").alias("a"), F.col("other_id").alias("b"))


def similar_groups(members: DataFrame, sets: DataFrame, signatures: DataFrame, least: float) -> DataFrame:
    """Components ``(node, component)`` of the links among similar members of the buckets ``(id, bucket, size)``.

    First every bucket compares its members with the one that shares most
    buckets, so that a group around one original needs one round. Links
    inside the groups found so far tell nothing new. So in later rounds a
    bucket compares all its members with up to ``LEADS`` of those outside its
    largest group, who are then done, until none is left outside. Most of
    these are no near duplicates at all: only pairs whose signatures agree
    well enough go on to the comparison of their shingles.

    A bucket with too many outsiders is split on the way, which can part two
    similar members. So at last all members of such buckets that share a rare
    shingle, but no group, are compared.
    """
    def alike(pairs: DataFrame) -> DataFrame:
        checked = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        checked = checked.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
        return stored(checked.where(jaccard("left", "right") >= least).select("a", "b"), "alike")

    pairs = members.join(most_connected(members), "bucket").where("id != lead")
    pairs = stored(pairs.select("bucket", F.col("id").alias("a"), F.col("lead").alias("b")), "pairs")
    first = alike(pairs)
    groups = stored(components(first), "components")
    rest = stored(outsiders(pairs.select(F.col("a").alias("id"), "bucket"), groups), "outsiders")
    crowded = rest.groupBy("bucket").agg(F.count_if("odd").alias("left")).where(F.col("left") > LEADS)
    crowded = stored(rest.join(crowded, "bucket", "left_semi").select("id").distinct(), "crowded")
    rest, links, step = rest.join(signatures, "id"), first, 0
    while True:
        members = stored(narrowed(rest, step), "buckets")
        if members.isEmpty():
            break
        step += FINER
        order = Window.partitionBy("bucket").orderBy("id")
        leads = members.where("odd").withColumn("place", F.row_number().over(order)).where(F.col("place") <= LEADS)
        leads = leads.select("bucket", F.col("id").alias("lead"), F.col("signature").alias("other"))
        agreeing = F.size(F.array_intersect("signature", "other")) >= least_agreement(least)
        pairs = members.join(leads, "bucket").where((F.col("id") != F.col("lead")) & agreeing)
        links = links.union(alike(pairs.select(F.col("id").alias("a"), F.col("lead").alias("b"))))
        rest = members.join(leads.select("bucket", F.col("lead").alias("id")), ["bucket", "id"], "left_anti")
    groups = stored(components(links), "components") if step else groups
    if crowded.isEmpty():
        return groups
    parted = alike(parted_pairs(sets.join(crowded, "id"), groups, least))
    return groups if parted.isEmpty() else components(links.union(parted))


def group_near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The group of each document: ``(doc_id, group_id)``.

    Two documents are linked if the Jaccard similarity of their sets of
    five-word shingles is at least ``least``; a group is all that links
    connect, named by its smallest ``doc_id``. Every row of ``docs (doc_id,
    text)`` gives one row; other columns are ignored, and rows with the same
    id are one document. Equal texts are always in one group, also those
    without words. A null text is alone in its group.
    """
    sketched = docs.select(
        "doc_id",
        F.when(F.col("text").isNotNull(), F.unhex(F.sha2("text", 256))).alias("copy"),
        signature("text").alias("signature"),
    )
    sketched = stored(sketched, "signatures")
    # One document stands for all copies of its text.
    firsts = sketched.where("copy is not null and doc_id is not null").groupBy("copy")
    firsts = stored(firsts.agg(F.min("doc_id").alias("id"), F.any_value("signature").alias("signature")), "texts")
    signatures = firsts.where("signature is not null").select("id", "signature")
    bands = F.expr(f"transform(sequence(0, {BANDS - 1}), i -> xxhash64(i, slice(signature, i * {BAND_SIZE} + 1, {BAND_SIZE})))")
    members = stored(shared_buckets(signatures.select("id", F.explode(bands).alias("bucket"))), "buckets")
    wanted = members.select("id").distinct()
    # Most texts share no bucket; they are left out before any text is moved.
    texts = docs.where(likely_in(wanted, "doc_id")).select(F.col("doc_id").alias("id"), "text").join(wanted, "id")
    sets = stored(texts.select("id", shingle_set("text").alias("shingles")).dropDuplicates(["id"]), "shingles")
    groups = similar_groups(members, sets, signatures, least)
    named = firsts.select("copy", "id").join(groups, F.col("id") == F.col("node"), "left")
    named = named.select("copy", F.coalesce("component", "id").alias("group"))
    found = sketched.select("doc_id", "copy").join(named, "copy", "left")
    return found.select("doc_id", F.coalesce("group", "doc_id").alias("group_id"))


def keep_first(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` that come first in their group of near duplicates, with all their columns.

    A row that repeats a document is left out too. Rows with a null text stay.
    Only texts of documents that may be left out are moved between tasks.
    """
    groups = stored(group_near_duplicates(docs, least), "groups")
    later = groups.where("doc_id != group_id").select("doc_id").distinct()
    repeated = groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("doc_id")
    doubtful = likely_in(later.union(repeated).toDF("id"), "doc_id")
    checked = docs.where(doubtful).join(later, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return docs.where(~doubtful).union(checked.select(*docs.columns))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_duplicates(read_folder_table(spark, data_dir, "documents"))
