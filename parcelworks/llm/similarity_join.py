"""Documents whose sets of five-word shingles overlap by three quarters, and their components.

Two sets that are similar enough share one of the first few elements of each, in
any common order (the prefix). The order here puts rare shingles first, so prefixes
hold shingles that few documents have, and those are indexed singly. A document made
up mostly of frequent shingles can only be similar to others of that kind; its
prefix is extended and pairs of frequent shingles are indexed, within groups that the
shingles' hashes fix: among one common shingle more than there are groups, two fall
into the same group, so no similar pair is missed.

The document with the fewest rare shingles under an index entry, the likely original,
leads it, and each document is first compared with the leader that it shares most
entries with. Most copies are linked that way, in proportion to their number. Only then are documents of
an entry that still lie in different components compared with each other. Bitmaps of
the sets rule most of these out without reading texts; every link is verified on the
full sets.

Defined results: a null text or one without words has an empty set and no links; a text
of fewer than five words is one shingle; repeated rows are linked with each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.llm.components import connected
from parcelworks.llm.storage import free_name, fresh_number, write_once
from parcelworks.llm.text_arrays import TextBlock, mix, slices, windows
from parcelworks.llm.worker import let_go

WIDTH = 5
FREQUENT_FROM = 17  # documents with a shingle
RANGE_BITS = 16  # first bits of a shingle's hash, by which counting is dealt over tasks; the next 32 tell shingles apart
MARK_BITS = 27  # first bits that shingles have in common if they share a mark
SORTED_AT_ONCE = 1 << 22  # shingles that a task sorts before it passes them on
RANGES_AT_ONCE = 1 << 12  # rows that it passes on in one batch, which Spark holds outside its heap


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    block = TextBlock(texts)
    begins, ends = block.words()
    owners = block.owner(begins)
    hashes = block.hashes(begins, ends, lower=True)
    n_words = np.bincount(owners, minlength=block.size)
    shingles, first = windows(hashes, owners, WIDTH)
    edges = np.searchsorted(owners[first], np.arange(block.size + 1))
    word_edges = np.concatenate([[0], np.cumsum(n_words)])
    out = []
    for i in range(block.size):
        if 0 < n_words[i] < WIDTH:
            few = hashes[word_edges[i] : word_edges[i + 1]]
            out.append(windows(few, np.zeros(len(few), dtype=np.int64), len(few))[0])
        else:
            out.append(np.unique(shingles[edges[i] : edges[i + 1]]))
    return out


def set_name(shingles: np.ndarray) -> int:
    """A hash that names a set."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], dtype=np.uint64)).view(np.int64)[0])


def needed(n: int) -> int:
    """Least overlap with any similar set, for a set of ``n``."""
    return (3 * n + 3) // 4


def marked(shingles: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Which shingles have their bit set in ``marks``."""
    place = (shingles >> np.uint64(64 - MARK_BITS)).astype(np.int64)
    return (marks[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def index_entries(shingles: np.ndarray, frequent: np.ndarray, repeated: np.ndarray) -> tuple[np.ndarray, int]:
    """Index entries of a set, and how many rare shingles it has.

    Entries are single rare shingles (even numbers) and pairs of frequent ones (odd numbers); similar sets share
    at least one. Rare shingles that no other document has lead nowhere and are left out.
    """
    n = len(shingles)
    if not n:
        return shingles, 0
    often = marked(shingles, frequent)
    single = shingles[~often][: n - needed(n) + 1]
    entries = [single[marked(single, repeated)] & ~np.uint64(1)]
    common = shingles[often]
    if len(common) >= needed(n) and n > 2:
        for size_class in {n.bit_length(), (4 * n // 3).bit_length()}:
            groups = max(1, (1 << size_class) // 16)
            prefix = common[: len(common) - needed(n) + groups + 1]
            group = mix(prefix) % np.uint64(groups)
            order = np.argsort(group, kind="stable")
            prefix, group = prefix[order], group[order]
            for step in range(1, len(prefix)):
                same = group[step:] == group[:-step]
                if not same.any():
                    break
                entries.append(mix(mix(prefix[:-step][same]) + prefix[step:][same] + np.uint64(size_class)) | np.uint64(1))
    return np.concatenate(entries), n - len(common)


def bitmap(shingles: np.ndarray) -> bytes:
    """Four to eight bits per shingle; each differing bit of two bitmaps proves a differing shingle."""
    bits = max(64, 1 << (4 * len(shingles)).bit_length())
    marks = np.zeros(bits, dtype=np.uint8)
    marks[(shingles % np.uint64(bits)).astype(np.int64)] = 1
    return np.packbits(marks).tobytes()


def may_be_similar(a: bytes, b: bytes, n_a: int, n_b: int) -> bool:
    """False only if the bitmaps prove that too many shingles differ."""
    x, y = np.frombuffer(a, dtype=np.uint8), np.frombuffer(b, dtype=np.uint8)
    while len(x) != len(y):
        if len(x) < len(y):
            x, y = y, x
        x = x[: len(x) // 2] | x[len(x) // 2 :]
    return 7 * int(np.bitwise_count(x ^ y).sum()) <= n_a + n_b


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether the intersection is at least three quarters of the union."""
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= 75 * (len(a) + len(b) - shared)


def _ranges(batches):
    """Hashes of all shingles, sorted and cut by their first bits: one row per range with the next 32 bits of each."""
    held: list[np.ndarray] = []

    def passed_on():
        # in place, as several workers do this at the same time
        shingles = np.concatenate(held)
        held.clear()
        shingles.sort()
        first = np.searchsorted(shingles, np.arange(1 << RANGE_BITS, dtype=np.uint64) << np.uint64(64 - RANGE_BITS))
        ranges = np.flatnonzero(np.diff(first, append=len(shingles)))
        edges = np.append(first[ranges], len(shingles)).astype(np.int64) * 4
        shingles >>= np.uint64(32 - RANGE_BITS)
        names = shingles.astype("<u4")
        blocks = pa.Array.from_buffers(pa.large_binary(), len(ranges), [None, pa.py_buffer(edges), pa.py_buffer(names)])
        rows = pa.record_batch([pa.array(ranges.astype(np.int32)), blocks.cast(pa.binary())], ["range", "names"])
        for at in range(0, len(rows), RANGES_AT_ONCE):
            yield rows.slice(at, RANGES_AT_ONCE)

    let_go()
    for batch in batches:
        for a, b in slices(batch.column(0)):
            held += [s for s in shingle_sets(batch.column(0).slice(a, b - a)) if len(s)]
            if sum(map(len, held)) >= SORTED_AT_ONCE:
                yield from passed_on()
    if held:
        yield from passed_on()


def _marks(batches):
    """Per range the marks of its frequent and of its repeated shingles. Rows come sorted by range."""
    def counted(at: int, blocks: list[bytes]):
        names = np.sort(np.frombuffer(b"".join(blocks), dtype="<u4"))
        first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
        times = np.diff(np.append(first, len(names)))
        found = []
        for least in (FREQUENT_FROM, 2):
            bits = np.zeros(1 << (MARK_BITS - RANGE_BITS), dtype=np.uint8)
            bits[names[first[times >= least]] >> np.uint32(32 - MARK_BITS + RANGE_BITS)] = 1
            found.append(np.packbits(bits, bitorder="little").tobytes())
        return pa.record_batch([pa.array([at], pa.int32()), *[pa.array([f]) for f in found]], ["range", "frequent", "repeated"])

    now, blocks = None, []
    for batch in batches:
        for at, names in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if at != now and blocks:
                yield counted(now, blocks)
                blocks = []
            now = at
            blocks.append(names)
    if blocks:
        yield counted(now, blocks)


def shingle_marks(documents: DataFrame, text_column: str) -> tuple[np.ndarray, np.ndarray]:
    """Bit tables of the shingles that at least ``FREQUENT_FROM`` and at least two documents have.

    Every shingle of every document is counted. The tables have 16 MB each, whatever the number of documents. A
    rare shingle that shares a bit with a frequent one counts as frequent in every document alike, which can
    change the number of candidates but never which links are found.
    """
    counted = documents.select(text_column).mapInArrow(_ranges, "range int, names binary")
    counted = counted.repartition("range").sortWithinPartitions("range").mapInArrow(_marks, "range int, frequent binary, repeated binary")
    tables = np.zeros((2, 1 << RANGE_BITS, 1 << (MARK_BITS - RANGE_BITS - 3)), dtype=np.uint8)
    for found in counted.toArrow().to_batches():
        for table, name in zip(tables, ("frequent", "repeated")):
            marks = np.frombuffer(b"".join(found[name].to_pylist()), dtype=np.uint8)
            table[found["range"].to_numpy()] = marks.reshape(-1, table.shape[1])
    return tables[0].reshape(-1), tables[1].reshape(-1)


def indexed_sets(text: Column, marks) -> Column:
    """Per text: size of its set, number of rare shingles in it, a hash that names it, its bitmap and its index entries."""
    kind = "struct<n bigint, own bigint, name bigint, bits binary, entries array<bigint>>"

    @F.arrow_udf(kind)
    def index(texts: pa.Array) -> pa.Array:
        let_go()
        sizes, own, names, bits, entries = [], [], [], [], []
        for a, b in slices(texts):
            for s in shingle_sets(texts.slice(a, b - a)):
                sizes.append(len(s))
                names.append(set_name(s))
                bits.append(bitmap(s))
                found, rare = index_entries(s, *marks.value)
                entries.append(found.view(np.int64))
                own.append(rare)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(own, pa.int64()), pa.array(names, pa.int64()), pa.array(bits, pa.binary()), pa.array(entries, pa.list_(pa.int64()))],
            ["n", "own", "name", "bits", "entries"],
        )

    return index(text)


def _with(pairs: DataFrame, side: str, table: DataFrame, columns: list[str]) -> DataFrame:
    """``pairs`` with columns of the sets named in ``side``; a set that very many pairs name can be split."""
    named = table.select(fresh_number(F.col("name")).alias("_name"), *[F.col(c).alias(f"{c}_{side}") for c in columns])
    return pairs.join(named, fresh_number(F.col(side)) == F.col("_name")).drop("_name")


def verified(pairs: DataFrame, sets: DataFrame, documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The pairs (``a``, ``b``) of set names that are similar."""

    @F.arrow_udf("boolean")
    def possible(a: pa.Array, b: pa.Array, n_a: pa.Array, n_b: pa.Array) -> pa.Array:
        return pa.array(map(may_be_similar, a.to_pylist(), b.to_pylist(), n_a.to_pylist(), n_b.to_pylist()), pa.bool_())

    @F.arrow_udf("struct<name bigint, shingles binary>")
    def full(texts: pa.Array) -> pa.Array:
        let_go()
        found = [s for a, b in slices(texts) for s in shingle_sets(texts.slice(a, b - a))]
        names = [set_name(s) for s in found]
        return pa.StructArray.from_arrays([pa.array(names, pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())], ["name", "shingles"])

    @F.arrow_udf("boolean")
    def exact(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([similar(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)) for x, y in zip(a, b)], pa.bool_())

    likely = _with(_with(pairs, "b", sets, ["n", "bits"]), "a", sets, ["n", "bits"])
    likely = write_once(likely.where(possible("bits_a", "bits_b", "n_a", "n_b")).select("a", "b"), "likely-pairs")
    named = likely.select(F.col("a").alias("name")).union(likely.select("b")).distinct()
    wanted = free_name(documents, "wanted_id")
    ids = sets.join(named, "name", "left_semi").select(F.col("id").alias(wanted))
    ids = write_once(ids, "wanted-ids")
    texts = documents.join(ids, documents[id_column].eqNullSafe(F.col(wanted)), "left_semi")
    shingles = write_once(texts.select(full(text_column).alias("s")).select("s.*").dropDuplicates(["name"]), "shingle-sets")
    both = _with(_with(likely, "b", shingles, ["shingles"]), "a", shingles, ["shingles"])
    return write_once(both.where(exact("shingles_a", "shingles_b")).select("a", "b"), "similar-pairs")


def similar_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links."""
    return _grouped(documents, id_column, text_column).select("id", "n_shingles", "component_id")


def _grouped(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The rows of ``similar_documents`` with the ``name`` of each set and ``first_name``, that of the component's first by id and name."""
    spark = documents.sparkSession
    marks = spark.sparkContext.broadcast(shingle_marks(documents, text_column))
    let_go()
    rows = write_once(
        documents.select(F.col(id_column).alias("id"), indexed_sets(F.col(text_column), marks).alias("s")).select("id", "s.*"),
        "indexed-documents",
    )
    sets = write_once(
        rows.where("n > 0").groupBy("name").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("bits").alias("bits")), "sets"
    )
    members = rows.where("n > 0").select("name", "n", "own", F.explode("entries").alias("entry"))
    first = F.min(F.struct("own", "n", "name")).alias("first")
    leaders = members.groupBy("entry").agg(first, F.min("name").alias("low"), F.max("name").alias("high")).where("low != high")
    leaders = leaders.select(fresh_number(F.col("entry")).alias("_entry"), F.col("first.name").alias("leader"), F.col("first.n").alias("leader_n"), F.col("first.own").alias("leader_own"))
    shared = members.join(leaders, fresh_number(F.col("entry")) == F.col("_entry")).where("name != leader")
    shared = write_once(shared.select("entry", "name", "n", "own", "leader", "leader_n", "leader_own").distinct(), "shared-entries")
    near = F.col("n_b") * 3 <= F.col("n_a") * 4
    # the leader that a set shares most entries with is the likeliest to be similar
    shares = shared.groupBy("name", "leader").agg(F.count(F.lit(1)).alias("n"))
    best = shares.groupBy(F.col("name").alias("b")).agg(F.max_by("leader", F.struct("n", "leader")).alias("a"))
    links = verified(best, sets, documents, id_column, text_column)

    roots = connected(links)
    # Entries of frequent shingles come in great numbers with nearly the same sets; the sets that share a leader there meet once.
    pairwise = (F.col("entry") % 2 == 0).alias("rare")
    place = F.when(pairwise, F.col("entry")).otherwise(F.col("leader")).alias("entry")
    members = shared.select(pairwise, place, "name", "n", "own")
    leaders = shared.select(pairwise, place, F.col("leader").alias("name"), F.col("leader_n").alias("n"), F.col("leader_own").alias("own"))
    joined = _rooted(members.unionByName(leaders).distinct(), "name", roots)
    apart = joined.groupBy("rare", "entry").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    still = (fresh_number(F.col("entry")) == F.col("_entry")) & (F.col("rare") == F.col("_rare"))
    apart = joined.join(apart.select(fresh_number(F.col("entry")).alias("_entry"), F.col("rare").alias("_rare")), still, "left_semi")
    apart = write_once(apart, "open-entries")
    # Sets without a common rare shingle share frequent ones at most: six sevenths of the smaller set at least, if they are similar.
    likely = apart.where("rare or 7 * (n - own) >= 6 * n")
    left, right = [t.select("rare", "entry", *[F.col(c).alias(f"{c}_{x}") for c in ("name", "n", "own", "root")]) for t, x in ((likely, "a"), (apart, "b"))]
    enough = F.col("rare") | (7 * F.least(F.col("n_a") - F.col("own_a"), F.col("n_b") - F.col("own_b")) >= 3 * (F.col("n_a") + F.col("n_b")))
    rest = left.join(right, ["rare", "entry"]).where((F.col("root_a") != F.col("root_b")) & near & enough)
    rest = rest.where((F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("name_a") < F.col("name_b"))))
    rest = rest.select(F.col("name_a").alias("a"), F.col("name_b").alias("b")).distinct()
    more = verified(rest, sets, documents, id_column, text_column)

    grouped = _rooted(sets.select("name", "id"), "name", connected(links.union(more)))
    first = F.min(F.when(F.col("id").isNotNull(), F.struct("id", "name")))
    lowest = grouped.groupBy("root").agg(first.alias("first")).select("root", F.col("first.id").alias("component_id"), F.col("first.name").alias("first_name"))
    components = write_once(grouped.join(lowest, "root").select("name", "component_id", "first_name"), "components")
    named = components.select(fresh_number(F.col("name")).alias("_name"), "component_id", "first_name")
    own = F.when(F.col("n") > 0, fresh_number(F.col("name")))
    return rows.join(named, own == F.col("_name"), "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"), "name", "first_name"
    )


def _rooted(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """``rows`` with the ``root`` of the component of ``column``."""
    key = roots.select(fresh_number(F.col("v")).alias("_v"), F.col("root").alias("_root"))
    joined = rows.join(key, fresh_number(F.col(column)) == F.col("_v"), "left")
    return joined.withColumn("root", F.coalesce("_root", column)).drop("_v", "_root")


def one_per_component(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with one of each component, the first by id and then by set; all columns unchanged.

    Rows without an id or without words have no component of their own and stay. Rows go by
    id; only rows whose id repeats are also compared by their sets.
    """

    @F.arrow_udf("bigint")
    def name(texts: pa.Array) -> pa.Array:
        return pa.array([set_name(s) if len(s) else None for a, b in slices(texts) for s in shingle_sets(texts.slice(a, b - a))], pa.int64())

    found = _grouped(documents, id_column, text_column).where("id is not null")
    first = (F.col("id") == F.col("component_id")) & (F.col("name") == F.col("first_name"))
    found_id, names, own, row = (free_name(documents, c) for c in ("found_id", "found_names", "own_name", "whole_row"))
    per_id = found.groupBy(F.col("id").alias(found_id)).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(((F.col("n_shingles") == 0) | first).cast("long")).alias("n_kept"),
        F.collect_set(F.when(first & (F.col("n_shingles") > 0), F.col("name"))).alias(names),
    )
    per_id = write_once(per_id.where("n_rows > 1 or n_kept = 0"), "near-copied-ids")
    known = documents[id_column] == F.col(found_id)
    single = documents.join(per_id, known, "left_anti")
    mixed = documents.join(per_id.where("n_rows > 1 and n_kept > 0").select(found_id, names), known).withColumn(own, name(text_column))
    wordless = mixed.where(F.col(own).isNull()).select(*documents.columns)
    columns = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    chosen = mixed.where(F.array_contains(names, F.col(own))).groupBy(found_id, own).agg(F.min_by(columns, text_column).alias(row))
    return single.unionByName(wordless).unionByName(chosen.select(*[F.col(row)[c].alias(c) for c in documents.columns]))
