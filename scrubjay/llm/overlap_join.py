"""Similar texts by an exact join: bounds from an R-tree of shingle counts, then a comparison of whole sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .arrow_text import text_slices
from .count_tree import AT_ONCE, CountTree
from .links import DEALT, components, confirmed
from .shingles import digest, shingle_sets

#: Groups that shingles are hashed to: the coordinates of a text.
GROUPS = 128
#: Counters that tell common shingles from rare ones, and how many of them are added up at a time.
COUNTERS, BLOCK = 1 << 18, 1 << 12
#: Earlier buckets that a text names in a bucket, so that a pair which met in one of them isn't given again.
EARLIER = 16
#: In buckets of more texts than CROWD, so many texts besides the most popular one are compared with all others first.
CROWD, GUESSES = 64, 6


def packed(counts: np.ndarray) -> bytes:
    """The counts with all their lowest bytes first: the others are nearly all zero and take no room when compressed."""
    return counts.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(column: pa.Array) -> np.ndarray:
    """The counts of each text of a column of packed ones."""
    planes = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 4, GROUPS)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<i4").reshape(-1, GROUPS)


def counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(46)).astype(np.int64)


def how_common(texts: DataFrame, words: int) -> np.ndarray:
    """For each counter the number of sets that hold its shingles, over all texts. Its size is fixed."""

    def count(batches):
        total = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(part.column("text"), words)])
                total += np.bincount(counter(found), minlength=COUNTERS).astype(np.uint32)
        blocks = total.reshape(-1, BLOCK)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array([b.tobytes() for b in blocks])], names=["block", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(BLOCK, np.uint64)
        for counts in table.column("counts"):
            total += np.frombuffer(counts.as_buffer(), np.uint32)
        return pa.table({"block": table.column("block")[:1], "counts": [total.tobytes()]})

    schema = "block int, counts binary"
    sums = texts.select("text").mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema).collect()
    total = np.zeros((COUNTERS // BLOCK, BLOCK), np.uint64)
    for row in sums:
        total[row["block"]] = np.frombuffer(row["counts"], np.uint64)
    return total.ravel()


def rare_shingles(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """For each text: the size of its set, a digest of the set, its counts by group, and its rarest shingles.

    In any one order of all shingles, two sets that share percent of their union share one of the first few of each. So
    the rarest are taken, which few texts hold.
    """
    common = texts.sparkSession.sparkContext.broadcast(how_common(texts, words))

    def sign(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                sizes, digests, counts, rare = [], [], [], []
                for shingles in shingle_sets(part.column("text"), words):
                    n = len(shingles)
                    order = np.argsort(common.value[counter(shingles)], kind="stable")
                    sizes.append(n)
                    digests.append(digest(shingles))
                    counts.append(packed(np.bincount((shingles % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS)))
                    rare.append(shingles[order[: n - -(-percent * n // 100) + 1]].view(np.int64))
                columns = [part.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), pa.array(counts, pa.binary()), pa.array(rare, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "set", "counts", "rare"])

    return texts.mapInArrow(sign, "id long, n long, set long, counts binary, rare array<long>")


def buckets(sets: DataFrame, percent: int) -> DataFrame:
    """The buckets in which sets meet by a rare shingle: key, size, least, the size of the smallest set, number, reach. Of buckets that hold the same sets the rarest is kept.

    If a shingle is the rarest that two sets share, they share no more than what either has from it on. So a set's reach
    there is the size of the largest set that it can be linked with, and the smaller of two linked sets reaches its own size.
    Buckets that hold no such pair are left out: most of those that unrelated texts make.
    """
    reach = F.expr(f"({100 + percent} * (n - place) - {percent} * n) div {percent}")
    keyed = sets.select(F.posexplode("rare").alias("place", "key"), "number", "n").select("key", "number", "n", reach.alias("reach")).withColumn("leads", F.col("reach") >= F.col("n"))
    # The smallest of 2 * n + leads tells the size of the smaller set of two, and whether it leads.
    found = [F.count("*").alias("size"), F.max("leads").alias("led"), F.min(2 * F.col("n") + F.col("leads").cast("long")).alias("least"), F.max("n").alias("most")]
    pair = f"least % 2 = 1 and 100 * (least div 2) >= {percent} * most"
    shared = keyed.groupBy("key").agg(*found).where(f"size > 2 and led or size = 2 and {pair}").select("key", "size", F.expr("least div 2").alias("least"))
    met = cut_lineage(keyed.select("key", "number", "reach").join(shared.hint("merge"), "key"))
    same = [F.bit_xor(F.xxhash64("number", F.lit(i))).alias(f"same{i}") for i in range(2)]
    reached = met.groupBy("key", "size").agg(*same, F.sum("reach").alias("reached"))
    chosen = reached.groupBy("size", "same0", "same1").agg(F.max(F.struct("reached", "key"))["key"].alias("key"))
    return met.join(chosen.select("key").hint("merge"), "key", "left_semi")


def met_earlier(visitors: np.ndarray, given: np.ndarray, members: np.ndarray, near: np.ndarray) -> np.ndarray:
    """For each pair whether its two texts name the same earlier bucket."""
    met = np.zeros(len(given), bool)
    for start in range(0, len(given), AT_ONCE):
        part = slice(start, start + AT_ONCE)
        met[part] = (visitors[given[part]][:, :, None] == members[near[part]][:, None, :]).any(axis=(1, 2))
    return met


def search_buckets(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs that may share percent of their union, of a visitor and a text of another class in the same bucket.

    rows: key, size, number, class and counts, and visits, true for texts that are compared with the whole bucket. The texts of
    a bucket are dealt to trees of bounded size, and its visitors go to each of them. If rows have reach and earlier,
    pairs out of reach in a bucket, and those that share one of the EARLIER keys in earlier, are left to other buckets.
    """
    if "earlier" not in rows.columns:
        rows = rows.withColumns({"earlier": F.array_repeat("number", EARLIER), "reach": F.lit(1 << 62)})
    parts = F.ceil(F.col("size") / DEALT)
    homes = rows.withColumn("part", F.pmod(F.xxhash64("number"), parts)).withColumn("visits", F.lit(False))
    visitors = rows.where("visits").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    dealt = homes.unionByName(visitors).select(F.xxhash64("key", "part").alias("bucket"), "visits", "number", "class", "counts", "reach", "earlier")

    def search(batches):
        bucket, held, tree = None, [], None
        for batch in batches:
            names = batch.column("bucket").to_numpy()
            visits = batch.column("visits").to_numpy(zero_copy_only=False)
            ids, classes = batch.column("number").to_numpy(), batch.column("class").to_numpy()
            counts, reach = unpacked(batch.column("counts")), batch.column("reach").to_numpy()
            earlier = batch.column("earlier").flatten().to_numpy().reshape(-1, EARLIER)
            cuts = np.flatnonzero((np.diff(names) != 0) | (np.diff(visits.astype(np.int8)) != 0)) + 1
            found = []
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(names)], strict=True):
                if start == end:
                    continue
                if names[start] != bucket:
                    bucket, held, tree = names[start], [], None
                part = ids[start:end], counts[start:end], classes[start:end], earlier[start:end], reach[start:end]
                if not visits[start]:
                    held.append(part)
                    continue
                if tree is None:
                    members, vectors, labels, known, reaches = (np.concatenate(column) for column in zip(*held, strict=True))
                    tree = CountTree(vectors, labels, percent)
                given, near = tree.search(part[1], part[2])
                close = (part[4][given] >= vectors[near].sum(axis=1)) & (reaches[near] >= part[1][given].sum(axis=1))
                given, near = given[close], near[close]
                new = ~met_earlier(part[3], given, known, near)
                given, near = given[new], near[new]
                found.append(np.stack([part[0][given], members[near]]))
            pairs = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
            pairs = np.unique(np.sort(pairs, axis=0), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    return dealt.repartition("bucket").sortWithinPartitions("bucket", "visits").mapInArrow(search, "a long, b long").distinct()


def first_guesses(met: DataFrame) -> DataFrame:
    """Buckets made of each popular text and those it meets: per bucket of met, the text that meets the most others.

    Crowded buckets also give some texts by hash, the same ones in all buckets of a group. Texts of the group that are not
    similar enough to one of them mostly are to another, and so needn't be compared with the whole group later.
    """
    popular = met.groupBy("number").agg(F.sum("size").alias("meets"))
    best = met.join(popular.hint("merge"), "number").groupBy("key").agg(F.max(F.struct("meets", "number"))["number"].alias("hub"))
    drawn = [F.min(F.struct(F.xxhash64("number", F.lit(i)).alias("hash"), "number"))["number"] for i in range(GUESSES)]
    others = met.where(F.col("size") > CROWD).groupBy("key").agg(F.array(*drawn).alias("hubs")).select("key", F.explode("hubs").alias("hub"))
    hubs = best.union(others)
    stars = cut_lineage(met.join(hubs.hint("merge"), "key").select(F.col("hub").alias("key"), "number", "class").distinct())
    sizes = stars.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    return stars.join(sizes.hint("merge"), "key").withColumn("visits", F.col("number") == F.col("key"))


def still_apart(met: DataFrame) -> DataFrame:
    """The buckets that hold several classes; all texts outside a bucket's largest class are to visit the whole bucket.

    Each text names the buckets just before, from the rarest shingle on, which is the same order in all texts. Two linked
    texts of different classes reach each other in the first bucket they share, so their pair is sure to come from there.
    """
    counts = met.groupBy("key", "class").agg(F.count("*").alias("n"))
    largest = counts.groupBy("key").agg(F.max(F.struct("n", "class"))["class"].alias("largest"), F.count("*").alias("classes")).where("classes > 1")
    mixed = met.join(largest.hint("merge"), "key").withColumn("visits", F.col("class") != F.col("largest")).drop("largest", "classes")
    before = F.collect_list("key").over(Window.partitionBy("number").orderBy(F.desc("reach")).rowsBetween(-EARLIER, -1))
    # A text's own number, which no other text names, fills the free places.
    return mixed.withColumn("earlier", F.slice(F.concat(before, F.array_repeat("number", EARLIER)), 1, EARLIER))


def all_links(sets: DataFrame, texts: DataFrame, words: int, percent: int, known: DataFrame | None = None) -> DataFrame:
    """Links that join any two sets which links join. known: links found before, whose classes aren't compared again.

    sets: number, id, n, set, counts and rare. First each set is compared with the one set of its buckets that meets the most
    others, which links most groups of copies. Then, in buckets that still hold several classes, all sets outside the
    largest class are compared with the bucket.
    """
    # A text that doesn't even reach the smallest one of a bucket has no link to find there.
    met = cut_lineage(buckets(sets, percent).where("reach >= least").drop("least"))
    counts = sets.select("number", "counts").hint("merge")

    def with_classes(links: DataFrame | None) -> DataFrame:
        if links is None:
            return met.withColumn("class", F.col("number"))
        classes = components(links).withColumnRenamed("id", "number").hint("merge")
        return cut_lineage(met.join(classes, "number", "left").withColumn("class", F.coalesce("class", "number")))

    tried = cut_lineage(search_buckets(first_guesses(with_classes(known)).join(counts, "number"), percent))
    links = confirmed(tried, sets, texts, words, percent)
    links = links if known is None else links.union(known)
    left = search_buckets(still_apart(with_classes(links)).join(counts, "number"), percent).join(tried.hint("merge"), ["a", "b"], "left_anti")
    return links.union(confirmed(cut_lineage(left), sets, texts, words, percent))


def overlap_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Each text's class: the smallest id that it reaches over links. No link is missed.

    Two texts are linked if their sets of `words`-word shingles share `percent` of their union. Returns id_column,
    n_shingles and component_id. Texts without words, or null, are in classes of their own; rows without an id have a
    null class and link no others; rows that repeat an id are texts of their own. Equal sets are compared as one.

    Texts meet in buckets by their rarest shingles, R-trees of shingle counts bound what two texts of a bucket can
    share, and the pairs that remain are compared on their whole sets.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = cut_lineage(rare_shingles(texts, words, percent))
    worded = (F.col("n") > 0) & F.col("id").isNotNull()
    distinct = signed.where(worded).groupBy("set").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("counts").alias("counts"), F.first("rare").alias("rare"))
    distinct = cut_lineage(distinct.withColumn("number", F.monotonically_increasing_id()))
    classes = components(all_links(distinct, texts, words, percent)).withColumnRenamed("id", "number")
    named = distinct.select("number", "set", "id").join(classes.hint("merge"), "number", "left").select("set", "id", F.coalesce("class", "number").alias("class"))
    least = named.groupBy("class").agg(F.min("id").alias("component_id"))
    found = named.join(least.hint("merge"), "class").select("set", "component_id")
    joined = signed.where(worded).join(found.hint("merge"), "set").select("id", "n", "component_id")
    every = joined.union(signed.where(~worded).select("id", "n", F.col("id").alias("component_id")))
    return every.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), "component_id")


def overlap_classes_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class among texts that share four fifths of their runs of five words."""
    return overlap_classes(spark.read.parquet(f"{folder}/documents.parquet"))
