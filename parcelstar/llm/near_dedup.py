"""Near-duplicate documents by an LSH forest.

Every text becomes the set of its runs of five words and a MinHash signature of that set. The
signature is cut into parts, and each part orders all documents: a forest of prefix trees, held as
sorted rows. Similar documents share long prefixes, so the candidates of a document are its
neighbours in each order. How much they must share adapts to the region: where few documents
start alike, neighbours share a few values; in crowded regions only those with the longest
common prefix stand side by side. The orders are range-partitioned, so a region of any size is
spread over tasks, and rows at the borders of partitions meet in a second, small pass.

Candidates are confirmed on their full sets. A copy may resemble only the original of a crowded
region, which neighbours can miss. So every region's members are also compared with the member
that has most confirmed links, until no new link is found. Each pass is linear in the region.

That finds most links, and an exact join finds the rest. Two sets that share enough must have one of
their rarest elements in common, so documents meet by those. Only documents that are not in one group
yet are compared, which spares large groups the comparison of all their pairs.

Texts with equal sets stand for each other from the start, so thousands of exact copies are one
entry in the forest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.llm.lookup import Lookup
from parcelstar.llm.tables import read, save
from parcelstar.llm.text_hashes import mix, shingle_hashes, word_slices
from parcelstar.operators.graph import connected_components

SHINGLE_WORDS = 5
TREES = 12
DEPTH = 8  # MinHash values in each tree's order
MIN_SHARED = 3  # values that neighbours share at least
NEIGHBOURS = 2  # rows compared on either side
SAMPLED = 16  # one in so many documents tells which shingles are frequent
MAX_FREQUENT = 1 << 20  # shingles whose frequency is known; the order of the others is by hash
_VALUE_BYTES = 4
_PARITY_WORDS = 8

_MULTIPLIERS = np.random.default_rng(20240229).integers(1, 2**63, TREES * DEPTH, dtype=np.uint64) | np.uint64(1)


def _sets(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    for words in word_slices(texts):
        yield words.row, [np.unique(shingle_hashes(words.hashes[a:b], SHINGLE_WORDS))
                          for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]


def _profile(texts: pa.Array) -> pa.Array:
    sizes, a, b, signatures = [], [], [], []
    for _, sets in _sets(texts):
        n = np.array([len(s) for s in sets])
        full = np.flatnonzero(n)
        sums = np.zeros((2, len(sets)), dtype=np.uint64)
        signature = np.zeros((len(full), len(_MULTIPLIERS)), dtype=">u4")
        if len(full):
            shingles = np.concatenate([sets[i] for i in full])
            starts = np.concatenate([[0], np.cumsum(n[full])[:-1]])
            sums[0, full] = np.add.reduceat(mix(shingles), starts)
            sums[1, full] = np.add.reduceat(mix(~shingles), starts)
            for k, multiplier in enumerate(_MULTIPLIERS):
                signature[:, k] = np.minimum.reduceat((shingles * multiplier) >> np.uint64(32), starts)
        made = iter(signature)
        sizes.append(n)
        a.append(sums[0].view(np.int64))
        b.append(sums[1].view(np.int64))
        signatures.extend(next(made).tobytes() if size else None for size in n)
    join = lambda parts: pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64), pa.int64())
    return pa.StructArray.from_arrays([join(sizes), join(a), join(b), pa.array(signatures, pa.binary())],
                                      ["n_shingles", "set_a", "set_b", "signature"])


def _shingle_set(texts: pa.Array) -> pa.Array:
    sets = [s.view(np.int64) for _, part in _sets(texts) for s in part]
    ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *sets])))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of rows at most ``NEIGHBOURS`` apart that start alike, and the partition's first and
    last rows (with no ``other``), whose neighbours may be in another partition."""
    trees, keys, ids, first = np.zeros(0, np.int32), np.zeros((0, DEPTH), ">u4"), np.zeros(0, np.int64), True

    def rows(tree, key, doc, other=None):
        return pa.RecordBatch.from_arrays(
            [pa.array(tree, pa.int32()), pa.array([k.tobytes() for k in key], pa.binary()), pa.array(doc, pa.int64()),
             pa.nulls(len(doc), pa.int64()) if other is None else pa.array(other, pa.int64())],
            ["tree", "prefix", "doc_id", "other"])

    for batch in batches:
        if not batch.num_rows:
            continue
        held = len(ids)
        trees = np.concatenate([trees, batch["tree"].to_numpy()])
        ids = np.concatenate([ids, batch["doc_id"].to_numpy()])
        new = np.frombuffer(b"".join(batch["prefix"].to_pylist()), ">u4").reshape(-1, DEPTH)
        keys = np.concatenate([keys, new])
        for k in range(1, NEIGHBOURS + 1):
            alike = (keys[k:, :MIN_SHARED] == keys[:-k, :MIN_SHARED]).all(axis=1)
            alike &= (trees[k:] == trees[:-k]) & (ids[k:] != ids[:-k])
            right = np.flatnonzero(alike) + k
            right = right[right >= held]
            yield rows(trees[right], keys[right][:, :0], ids[right], ids[right - k])
        if first:
            yield rows(trees[:NEIGHBOURS], keys[:NEIGHBOURS], ids[:NEIGHBOURS])
            first = False
        trees, keys, ids = trees[-NEIGHBOURS:], keys[-NEIGHBOURS:], ids[-NEIGHBOURS:]
    if not first:
        yield rows(trees, keys, ids)


_PROFILE = "n_shingles bigint, set_a bigint, set_b bigint, signature binary"
_FOUND = "tree int, prefix binary, doc_id bigint, other bigint"


def _pairs(found: DataFrame) -> DataFrame:
    return found.where("other is not null").select(F.least("doc_id", "other").alias("a"),
                                                   F.greatest("doc_id", "other").alias("b"))


def _candidates(forest: DataFrame) -> DataFrame:
    n = int(forest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["tree", "prefix", "doc_id"]
    found = save(forest.repartitionByRange(n, *order).sortWithinPartitions(*order)
                 .mapInArrow(_neighbours, _FOUND), "neighbours")
    borders = (found.where("other is null").select(*order).distinct()  # a few rows for each partition
               .coalesce(1).sortWithinPartitions(*order).mapInArrow(_neighbours, _FOUND))
    return save(_pairs(found).union(_pairs(borders)).distinct(), "pairs")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets share at least ``percent`` of their union."""
    shared, both = F.size(F.array_intersect("set_of_a", "set_of_b")), F.size("set_of_a") + F.size("set_of_b")
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_of_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_of_b")), "b")
            .select("a", "b", shared.alias("shared"), both.alias("both"))
            .where(F.col("shared") * 100 >= (F.col("both") - F.col("shared")) * percent).select("a", "b"))


def _sets_of(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The sets of all documents in ``pairs``."""
    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # The ids grow with the corpus, so they are merged with the texts at every size, never broadcast.
    return save(docs.join(involved.hint("merge"), "doc_id", "left_semi")
                .select("doc_id", F.arrow_udf(_shingle_set, "array<bigint>")("text").alias("shingles")), "sets")


def _components(links: DataFrame) -> DataFrame:
    edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    ends = edges.select(F.col("src").alias("node")).union(edges.select("dst"))
    return connected_components(ends, edges).select(F.col("node").alias("doc_id"), "component")


def _to_hubs(regions: DataFrame, links: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs of each region's best linked member with the members outside its component."""
    degree = links.select(F.explode(F.array("a", "b")).alias("doc_id")).groupBy("doc_id").agg(F.count("*").alias("n"))
    members = (regions.join(labels.join(degree, "doc_id"), "doc_id", "left")
               .select("tree", "start", "doc_id", F.coalesce("component", "doc_id").alias("component"),
                       F.coalesce("n", F.lit(0)).alias("n")))
    hubs = (members.groupBy("tree", "start")
            .agg(F.max(F.struct("n", (-F.col("doc_id")).alias("minus_id"), F.col("component").alias("its"))).alias("hub"))
            .where("hub.n > 0"))
    return (members.join(hubs, ["tree", "start"]).where("component != hub.its")
            .select(F.least(F.col("doc_id"), -F.col("hub.minus_id")).alias("a"),
                    F.greatest(F.col("doc_id"), -F.col("hub.minus_id")).alias("b")).distinct())


def _frequencies(docs: DataFrame) -> Lookup:
    """How many sampled documents have a shingle, for the most frequent ones."""
    shingles = F.arrow_udf(_shingle_set, "array<bigint>")
    counts = save(docs.where(f"pmod(xxhash64(doc_id), {SAMPLED}) = 0").select(F.explode(shingles("text")).alias("shingle"))
                  .groupBy("shingle").agg(F.count("*").alias("n")).where("n > 2 and shingle != 0"), "frequent-shingles")
    least, room = 3, MAX_FREQUENT
    for r in sorted(counts.groupBy("n").agg(F.count("*").alias("shingles")).collect(), reverse=True):
        room -= r.shingles
        if room < 0:
            least = r.n + 1
            break
    found = counts.where(F.col("n") >= least).toArrow()
    return Lookup(found["shingle"].to_numpy().view(np.uint64), found["n"].to_numpy())


def _rarest(frequencies: Broadcast, percent: int) -> Callable[[pa.Array], pa.Array]:
    """Texts → size of the set, its rarest shingles, one of which any set that shares enough must
    have among its own, and for each of 512 parts of all hashes whether the set has an odd number there."""
    def rarest(texts: pa.Array) -> pa.Array:
        sizes, chosen, ends, parities = [], [], [], []
        for _, sets in _sets(texts):
            n, shingles = np.array([len(s) for s in sets]), np.concatenate(sets)
            starts, doc = np.cumsum(n) - n, np.repeat(np.arange(len(sets)), n)
            parity, full = np.zeros((len(sets), _PARITY_WORDS), np.uint64), n > 0
            if len(shingles):
                part = shingles >> np.uint64(55)
                bit = np.uint64(1) << (part & np.uint64(63))
                for k in range(_PARITY_WORDS):
                    parity[full, k] = np.bitwise_xor.reduceat(np.where(part >> np.uint64(6) == k, bit, np.uint64(0)), starts[full])
            shingles = shingles[np.lexsort((frequencies.value.get(shingles, 0), doc))]  # equally frequent ones stay in order
            taken = np.where(full, n - -(-percent * n // 100) + 1, 0)
            chosen.append(shingles[np.arange(len(shingles)) - starts[doc] < taken[doc]].view(np.int64))
            sizes.append(n)
            ends.append(taken)
            parities.append(parity.ravel().view(np.int64))
        join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
        lists = lambda lengths, parts: pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(join(parts)))
        n = join(sizes)
        return pa.StructArray.from_arrays([pa.array(n), lists(join(ends), chosen), lists(np.full(len(n), _PARITY_WORDS), parities)],
                                          ["n", "rarest", "parity"])
    return rarest


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows without those whose shingle no other row has. The ends of a batch always stay."""
    for batch in batches:
        shingles, keep = batch["shingle"].to_numpy(), np.ones(batch.num_rows, dtype=bool)
        same = shingles[1:] == shingles[:-1]
        keep[1:-1] = same[1:] | same[:-1]
        yield batch.filter(pa.array(keep))


def _between_groups(docs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All pairs of documents from different ``groups(doc_id, component)`` that may share enough.

    With shingles in one order, rarest first, the first one that two sets share must leave room for all
    that they have to share. Frequent shingles come late, so what many documents share rarely
    makes a pair.
    """
    spark = docs.sparkSession
    rarest = F.arrow_udf(_rarest(spark.sparkContext.broadcast(_frequencies(docs)), percent),
                         "n bigint, rarest array<bigint>, parity array<bigint>")
    sets = save(docs.select("doc_id", rarest("text").alias("r")).select("doc_id", "r.*"), "rarest-shingles")
    order = ["shingle", "doc_id"]
    met = (sets.where("doc_id is not null").select("doc_id", "n", F.posexplode("rarest").alias("place", "shingle"))
           .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
           .mapInArrow(_met, "doc_id bigint, n bigint, place int, shingle bigint"))
    members = save(save(met, "shared-shingles").join(groups, "doc_id"), "shared-shingles")

    # Members of a shingle's largest group only meet those outside it, so its pairs are never made.
    largest = (members.groupBy("shingle", "component").agg(F.count("*").alias("members"))
               .groupBy("shingle").agg(F.max(F.struct("members", "component"))["component"].alias("largest"), F.count("*").alias("groups"))
               .where("groups > 1").drop("groups"))
    members = save(members.join(largest, "shingle").withColumn("in_largest", F.expr("component = largest")).drop("largest"), "shared-shingles")
    needed = lambda m, n: f"({percent} * ({m} + {n}) + {99 + percent}) div {100 + percent}"  # shared by sets of these sizes
    smaller = members.where(f"place <= n - {needed('n', 'n')}").select(
        "shingle", F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("place").alias("place_a"), F.col("component").alias("component_a"),
        F.explode(F.expr("if(in_largest, array(false), array(false, true))")).alias("in_largest"))
    pairs = (smaller.join(members, ["shingle", "in_largest"])
             .where(f"""component_a != component and (n_a < n or n_a = n and a < doc_id) and n_a * 100 >= n * {percent}
                    and place_a <= n_a - {needed('n_a', 'n')} and place <= n - {needed('n_a', 'n')}""")
             .select("a", F.col("doc_id").alias("b")).distinct())

    # Parts where only one of two sets has an odd number hold at least one shingle that they don't share.
    side = lambda x: sets.select(F.col("doc_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("parity").alias(f"parity_{x}"))
    return save(pairs.join(side("a"), "a").join(side("b"), "b")
                .where(f"""aggregate(zip_with(parity_a, parity_b, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x)
                       <= n_a + n_b - 2 * ({needed('n_a', 'n_b')})""").select("a", "b").distinct(), "pairs")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``docs(doc_id, text)`` → one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` and ``kept``.

    Documents are linked when their sets share at least ``percent`` of their union, and
    ``component_id`` is the smallest id that a document reaches over links. One document of each
    component is kept. Texts that are null or have no word are linked with nothing. Rows that
    repeat an id are one document. A row without an id is kept, with a null component.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    profile = F.arrow_udf(_profile, _PROFILE)
    profiles = save(docs.select("doc_id", profile("text").alias("p")).select("doc_id", "p.*"), "profiles")
    same = ["n_shingles", "set_a", "set_b"]
    named = profiles.where("n_shingles > 0 and doc_id is not null")
    first = save(named.groupBy(*same).agg(F.min("doc_id").alias("first_id")), "first-copies")

    width = DEPTH * _VALUE_BYTES
    forest = save(named.join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
                  .select("doc_id", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
                  .select("tree", F.expr(f"substring(signature, tree * {width} + 1, {width})").alias("prefix"), "doc_id"),
                  "forest")
    pairs = _candidates(forest)
    sets = _sets_of(pairs, docs)
    links = save(_confirmed(pairs, sets, percent), "links")

    starts = forest.select("tree", F.expr(f"substring(prefix, 1, {MIN_SHARED * _VALUE_BYTES})").alias("start"), "doc_id")
    crowded = starts.groupBy("tree", "start").agg(F.count("*").alias("n")).where(F.col("n") > NEIGHBOURS + 1)
    regions = save(starts.join(crowded.drop("n"), ["tree", "start"]), "regions")
    labels = save(_components(links), "components")
    while True:
        tried, pairs = pairs, save(_to_hubs(regions, links, labels).join(pairs, ["a", "b"], "left_anti"), "hub-pairs")
        more = save(_confirmed(pairs, sets, percent), "links")
        if more.isEmpty():
            break
        pairs, links = tried.union(pairs), links.union(more)
        labels = save(_components(links), "components")

    groups = first.select(F.col("first_id").alias("doc_id")).distinct().join(labels, "doc_id", "left") \
        .select("doc_id", F.coalesce("component", "doc_id").alias("component"))
    pairs = _between_groups(docs, groups, percent)
    if not pairs.isEmpty():
        links = links.union(save(_confirmed(pairs, _sets_of(pairs, docs), percent), "links"))
        labels = save(_components(links), "components")

    # Copies, and rows that repeat an id, are links too: each set's component is then the smallest over its rows.
    component = first.join(labels.withColumnRenamed("doc_id", "first_id"), "first_id", "left") \
        .select(*same, F.coalesce("component", "first_id").alias("component_id"))
    return (profiles.join(component, same, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-identical texts in ``documents``, and the one to keep of each."""
    return near_duplicates(read(spark, tables_dir, "documents"))
