"""Link documents whose sets of word shingles are nearly equal, through a matrix of tokens and groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrow import hash_words, mix, slices, split_words
from marquee.llm.bitmap import key_bitmap, may_hold
from marquee.operators.graph import connected_components
from marquee.session import Scratch

CELLS, BLOCKS = 1 << 20, 64
PASSES, MOST_MEMBERS = 4, 16
# The upper bits of a hash that choose its place among a set's marks.
MARK_BITS = 10
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    Letters A-Z count as small ones.  A text with fewer words than a shingle
    has one, of all its words; a text without words has none.
    """
    found, bounds = split_words(texts)
    hashes = hash_words(pc.ascii_lower(found))
    rolled = hashes
    for width in range(1, words):
        rolled = mix(rolled[:-1] * FACTOR + hashes[width:]) if len(rolled) else rolled
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if last - first >= words:
            yield np.unique(rolled[first : last - words + 1])
        elif last > first:
            yield np.array([xxhash.xxh3_64_intdigest(hashes[first:last].tobytes())], np.uint64)
        else:
            yield np.zeros(0, np.uint64)


def _shorten(own: np.ndarray) -> bytes:
    """The upper 48 bits of sorted hashes: enough to compare two sets, and a quarter less to send."""
    return own.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _restore(data: bytes) -> np.ndarray:
    whole = np.zeros((len(data) // 6, 8), np.uint8)
    whole[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return whole.view("<u8").ravel()


def _marks(own: np.ndarray) -> bytes:
    """Bits that tell whether an odd number of a set's hashes fall on each place.

    Two sets differ in at least as many hashes as their marks differ in bits.
    """
    odd = np.bincount((own >> np.uint64(64 - MARK_BITS)).astype(np.int64), minlength=1 << MARK_BITS) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def shingle_counts(docs: DataFrame, words: int) -> np.ndarray:
    """How many sets hold the shingles of each of ``CELLS`` cells, over all texts.

    It only settles which shingles count as rare, so shared cells do no harm.
    Its size is fixed: 4 MB reach the driver, whatever the input.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in slices(batches, "text"):
            found = np.concatenate(list(shingle_sets(batch.column("text"), words)))
            total += np.bincount((found % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        if total.any():
            parts = [part.astype("<i8").tobytes() for part in np.split(total, BLOCKS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array(parts, pa.binary())], ["block", "counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
                totals[block] = totals.get(block, 0) + np.frombuffer(counts, "<i8")
        rows = [{"block": block, "counts": np.minimum(total, 2**31 - 1).astype("<i4").tobytes()} for block, total in totals.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("block", pa.int32()), ("counts", pa.binary())]))

    kind = "block int, counts binary"
    blocks = {row.block: row.counts for row in docs.select("text").mapInArrow(count, kind).repartition("block").mapInArrow(add_up, kind).collect()}
    empty = bytes(4 * CELLS // BLOCKS)
    return np.frombuffer(b"".join(blocks.get(block, empty) for block in range(BLOCKS)), "<i4")


def describe(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row: size and digest of its set, ``PASSES`` grouping keys, and the rarest shingles, the rarest first.

    Two linked sets share one of their rarest ``n - needed + 1`` shingles, as
    neither can miss more than ``n - needed`` of its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, words))
    seeds = mix(np.arange(1, PASSES + 1, dtype=np.uint64))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, digests, keys, rare = [], [], [], []
            for own in shingle_sets(batch.column("text"), words):
                n = len(own)
                sizes.append(n)
                digests.append(xxhash.xxh3_128_digest(own.tobytes()))
                keys.append([int(mix(own ^ seed).min().view(np.int64)) for seed in seeds] if n else [])
                order = (shared.value[own % np.uint64(CELLS)].astype(np.uint64) << np.uint64(32)) | (own >> np.uint64(32))
                needed = -(-percent * n // 100)
                rare.append(own[np.argsort(order, kind="stable")[: n - needed + 1]].view(np.int64))
            bounds = np.cumsum([0, *map(len, rare)]).astype(np.int32)
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
            columns.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(rare))))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "digest", "keys", "rare"])

    return docs.mapInArrow(work, "doc_id long, n long, digest binary, keys array<long>, rare array<long>")


def within_reach(queries: DataFrame, members: DataFrame, marked: DataFrame, percent: int) -> DataFrame:
    """The rows of ``queries`` whose group has a member that their set may link with, judged by sizes and marks.

    ``marked`` has ``doc_id, n, marks``.  Linked sets differ in few shingles,
    so sets whose marks differ in more bits need not be sent to each other.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(start, 1000) for whole in batches for start in range(0, whole.num_rows, 1000)):
            own = batch.column("own")
            at, members = np.repeat(np.arange(len(own)), pc.list_value_length(own).to_numpy()), own.flatten()
            asked = np.frombuffer(b"".join(batch.column("marks").to_pylist()), np.uint64).reshape(len(own), -1)
            others = np.frombuffer(b"".join(pc.struct_field(members, "marks").to_pylist()), np.uint64).reshape(len(members), -1)
            both = batch.column("n").to_numpy()[at] + pc.struct_field(members, "n").to_numpy()
            apart = np.bitwise_count(asked[at] ^ others).sum(1, dtype=np.int64)
            near = np.unique(at[(100 + percent) * apart <= (100 - percent) * both])
            yield batch.select(["query", "group"]).take(pa.array(near))

    parts = members.join(marked, F.col("member") == F.col("doc_id")).groupBy("group", "part")
    parts = parts.agg(F.collect_list(F.struct("n", "marks")).alias("own")).select("group", "own")
    sent = queries.join(marked, F.col("query") == F.col("doc_id")).select("query", "group", "n", "marks")
    return sent.join(parts, "group").mapInArrow(judge, "query long, group long").distinct()


def open_groups(docs: DataFrame, queries: DataFrame, members: DataFrame, words: int, percent: int, scratch: Scratch) -> DataFrame:
    """Compare queries with the groups that they are sent to: ``src, dst``, one link for each group part that has any.

    ``queries`` has ``query, group``, ``members`` has ``group, part, member``.
    Only queries within reach of a member are sent, with all their shingles.
    A part is stored with the union of its members' shingles.  A query that
    shares too few with the union can't link with any member; only otherwise
    are the members opened.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids = batch.column("doc_id").fill_null(0).to_numpy()
            batch = batch.filter(pa.array(may_hold(shared.value, ids)))
            found = [(len(own), _marks(own), _shorten(own)) for own in shingle_sets(batch.column("text"), words)]
            columns = [pa.array([one[i] for one in found], kind) for i, kind in enumerate((pa.int64(), pa.binary(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n", "marks", "shingles"])

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unions = [
                b"" if len(own) == 1 else _shorten(np.unique(_restore(b"".join(one["shingles"] for one in own.as_py()))))
                for own in batch.column("own")
            ]
            yield batch.append_column("union", pa.array(unions, pa.binary()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            # One row at a time, as a row holds many sets.
            for row in zip(*(batch.column(name) for name in ("query", "shingles", "own", "union"))):
                query, shingles, own, union = (value.as_py() for value in row)
                asked = _restore(shingles)
                if union and 100 * _common(asked, _restore(union)) < percent * len(asked):
                    continue
                for one in own:
                    other = _restore(one["shingles"])
                    if 100 * min(len(asked), len(other)) >= percent * max(len(asked), len(other)):
                        common = _common(asked, other)
                        if 100 * common >= percent * (len(asked) + len(other) - common):
                            links.append({"src": query, "dst": one["member"]})
                            break
            yield pa.RecordBatch.from_pylist(links, pa.schema([("src", pa.int64()), ("dst", pa.int64())]))

    own = Scratch(docs.sparkSession)
    queries, members = own.table(queries), own.table(members)
    # Texts stay where they lie; only sets that are asked for, and a few more, are stored.
    asked = queries.select(F.col("query").alias("id")).union(members.select("member"))
    shared = docs.sparkSession.sparkContext.broadcast(key_bitmap(asked))
    found = own.table(docs.mapInArrow(sets, "doc_id long, n long, marks binary, shingles binary"))
    queries = own.table(within_reach(queries, members, found.select("doc_id", "n", "marks"), percent))
    members = members.join(queries.select("group").distinct(), "group", "left_semi")
    parts = members.join(found, F.col("member") == F.col("doc_id")).groupBy("group", "part")
    parts = parts.agg(F.collect_list(F.struct("member", "shingles")).alias("own"))
    parts = parts.mapInArrow(unite, "group long, part int, own array<struct<member:long,shingles:binary>>, union binary")
    sent = queries.join(found, F.col("query") == F.col("doc_id")).select("query", "group", "shingles")
    own.release()
    links = sent.join(parts, "group").select("query", "shingles", "own", "union")
    links = scratch.table(links.mapInArrow(compare, "src long, dst long"))
    own.remove()
    own.release()
    return links


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two sorted arrays of distinct values share."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    if not len(small):
        return 0
    return int((large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small).sum())


def groups_to_ask(rows: DataFrame, percent: int) -> DataFrame:
    """Which groups may hold a partner of a set in another group: ``query, group``; the smaller group asks the larger one.

    ``rows`` has ``id, n, group, size, place, token``: the shingles that each
    set starts with, from the rarest on.  Up to the first shingle that two sets
    share, each has only shingles that the other lacks, so both must have
    enough left from there on for all that linked sets of their sizes share.
    The set with fewer shingles must then have it among a smaller first part,
    so shingles that come later in both never bring sets together.  That spares
    variants of one text, which differ too much to link, from meeting in pairs.
    """
    # Linked sets share ``percent * (n + its n) / (100 + percent)``: what is left of one, less its own part, must cover the other's.
    spare = (100 + percent) * (F.col("n") - F.col("place")) - percent * F.col("n")
    rows = rows.withColumn("spare", spare).withColumn("early", F.col("spare") >= percent * F.col("n"))
    matrix = rows.groupBy("token", "early", "group", "size").agg(F.min("n").alias("least"), F.max("spare").alias("most"))
    matrix = matrix.select(F.col("token").alias("its"), F.col("early").alias("first"), F.col("group").alias("other"), F.col("size").alias("others"), "least", "most")
    meets = F.when(F.col("early"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
    asking = rows.select("id", "n", "group", "size", "token", "spare", F.explode(meets).alias("meets"))
    same = (F.col("token") == F.col("its")) & (F.col("meets") == F.col("first"))
    ahead = F.struct("others", "other") > F.struct("size", "group")
    enough = (F.col("spare") >= percent * F.col("least")) & (F.col("most") >= percent * F.col("n"))
    return asking.join(matrix, same & ahead & enough).select(F.col("id").alias("query"), F.col("other").alias("group")).distinct()


def near_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by links: two link when their sets' Jaccard similarity is ``percent`` hundredths or more.

    Equal sets stand as one.  Similar sets are then brought into groups: for
    each of a few hash orders, sets with the same first shingle are compared
    with the smallest id among them.  What remains are links between groups.
    For them a matrix tells which groups hold a rare shingle of a set, and
    ``open_groups`` compares the set with those of the groups that can hold a
    partner.  So all links between sets are found, or follow from others, and
    groups of thousands of near copies never meet pair by pair.

    Null texts and texts without words link with nothing.  Rows that share a
    ``doc_id`` count as one document with all their links.  Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of its group).
    """
    scratch, early, rare = (Scratch(docs.sparkSession) for _ in range(3))
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    described = early.table(describe(docs, words, percent))
    usable = described.filter("n > 0 and doc_id is not null")
    first = F.min_by(F.struct("keys", "rare"), "doc_id").alias("own")
    full = rare.table(usable.groupBy("digest", "n").agg(F.min("doc_id").alias("id"), first).select("digest", "n", "id", "own.*"))
    described, kinds = scratch.table(described.select("doc_id", "n", "digest")), scratch.table(full.drop("rare"))
    early.remove()

    keyed = kinds.select("id", "n", F.posexplode("keys").alias("pass", "key"))
    leaders = scratch.table(keyed.groupBy("pass", "key").agg(F.min("id").alias("group"), F.count("id").alias("size")).filter("size > 1"))
    queries = keyed.join(leaders, ["pass", "key"]).filter("id != group").select(F.col("id").alias("query"), "group").distinct()
    queries = scratch.table(queries)
    alone = queries.select("group", F.lit(0).alias("part"), F.col("group").alias("member")).distinct()
    links = open_groups(docs, queries, alone, words, percent, scratch)

    groups = connected_components(kinds.select(F.col("id").alias("node")), links)
    sizes = scratch.table(groups.groupBy("component").agg(F.count("node").alias("size")))
    grouped = scratch.table(groups.join(sizes, "component").select(F.col("node").alias("id"), F.col("component").alias("group"), "size"))
    # Most rare shingles stand in one group only and can't lead to another.
    full = rare.table(full.select("id", "n", "rare").join(grouped, "id"))
    tokens = full.select("group", F.explode("rare").alias("token"))
    apart = tokens.groupBy("token").agg(F.min("group").alias("a"), F.max("group").alias("b"))
    apart = scratch.table(apart.filter("a != b").select("token"))
    scratch.release()
    shared = docs.sparkSession.sparkContext.broadcast(key_bitmap(apart))

    def keep_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(shared.value, batch.column("token").to_numpy())))

    tokens = full.select("id", "n", "group", "size", F.posexplode("rare").alias("place", "token"))
    rows = scratch.table(tokens.mapInArrow(keep_apart, tokens.schema).join(apart, "token"))
    rare.remove()
    queries = scratch.table(groups_to_ask(rows, percent))
    scratch.release()
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / MOST_MEMBERS)).cast("int").alias("part")
    members = grouped.join(queries.select("group").distinct(), "group").select("group", part, F.col("id").alias("member"))
    more = open_groups(docs, queries, members, words, percent, scratch)

    ties = links.union(more).union(grouped.select("id", "group").filter("id != group"))
    final = connected_components(kinds.select(F.col("id").alias("node")), ties)
    named = scratch.table(kinds.select("id", F.col("digest").alias("its")).join(final, F.col("id") == F.col("node")).select("its", "component"))
    joined = described.select("doc_id", "n", F.when(F.col("n") > 0, F.col("digest")).alias("digest")).join(named, F.col("digest") == F.col("its"), "left")
    return joined.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
