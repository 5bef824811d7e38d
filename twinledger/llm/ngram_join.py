"""Similarity join of documents on their word shingles.

The join is a sparse matrix product: the incidence matrix of documents and shingles times its own
transpose gives the number of shingles that two documents share. Only small dense blocks of that
product are ever computed, and only where bounds that follow from the documents' sizes leave room
for a link:

1. Shingles that repeat across documents are counted, so that common ones come last.
2. A document enters the columns of its rarest shingles only. Two linked documents must meet in
   one of them, since what is left of either is too small for the overlap that a link needs.
3. Documents of a large column are held against one or two of its documents first. Those that link
   form a star, and no two documents of a star need to be compared again.
4. Within a column, pairs are dropped whose sizes in 64 ranges of the shingle space can't add up to
   that overlap. The others tie documents into clusters.
5. Long documents fill 64 ranges evenly, so that nearly any two seem to fit. The documents of each
   cluster are therefore held against each other again by the sizes of ranges that hold a few
   shingles each, which parts most clusters of long documents.
6. Each cluster is cut into blocks of documents. A task gets the texts of two blocks, accumulates
   the overlap counts of their documents, and returns the links as a spanning forest.

Large columns are cut into blocks like clusters, so no task gets more than two blocks of either.

Documents with equal shingle sets are one node throughout, so copies cost nothing more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinledger.llm import text as words
from twinledger.llm.components import components, forest
from twinledger.llm.storage import stored

#: Two documents link when 100 * overlap >= PERCENT * union.
PERCENT = 80
#: Shingles counted together before those seen once are left out.
COUNTED = 1 << 22
#: Common shingles known by their counts. The rest comes first, in the order of the hashes.
COMMON = 1 << 20
#: Ranges of the shingle space whose sizes bound an overlap.
RANGES = 64
#: Shingles in a range, at most on average, where long documents are compared by finer ranges.
IN_RANGE = 8
#: Shingles counted at a time in the product of two blocks.
COLUMNS = 1 << 20
#: Pairs compared at a time within the columns.
PAIRS = 1 << 19
#: Sizes of ranges compared at a time.
SIZES = 1 << 22
#: Documents of a block.
BLOCK = 512


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count shingles over many texts at a time; those seen once are left out."""
    held: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        grams = np.concatenate(held or [np.zeros(0, np.uint64)])
        held.clear()
        grams.sort()
        # most shingles differ from both neighbours and go before the others are counted
        same = np.zeros(len(grams) + 1, bool)
        same[1:-1] = grams[1:] == grams[:-1]
        grams, counts = np.unique(grams[same[1:] | same[:-1]], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], ["gram", "n"])

    for batch in batches:
        for _, _, units, bounds in words.slices(batch.column(0)):
            held.append(words.shingles(units, bounds)[0])
            if sum(map(len, held)) >= COUNTED:
                yield counted()
    yield counted()


def _common(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles, at most COMMON of them, with their counts over all documents."""
    counts = stored(docs.select("text").mapInArrow(_repeated, "gram long, n long")
                    .groupBy("gram").agg(F.sum("n").alias("n")), "grams")
    least, room = 1 << 62, COMMON
    # counts above 1,000 share a level, so the histogram has at most 1,001 rows
    for row in sorted(counts.groupBy(F.least("n", F.lit(1000)).alias("n")).count().collect(),
                      reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row["n"]
    found = counts.where(F.col("n") >= least).toArrow()
    grams = found["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return grams[order], np.minimum(found["n"].to_numpy()[order], 65535).astype(np.uint16)


def _node(grams: np.ndarray) -> int:
    """One number for a set of shingles."""
    return int(words.mix(np.add.reduce(words.mix(grams), keepdims=True)).view(np.int64)[0])


def _fine_ranges(grams: np.ndarray) -> bytes:
    """Sizes of a long document's ranges, of which there are RANGES times a power of two."""
    bits = (RANGES - 1).bit_length() + ((len(grams) - 1) // (RANGES * IN_RANGE)).bit_length()
    return np.bincount((grams >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).astype(np.uint16).tobytes()


def _most_shared(ranges: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The most shingles that the documents ``a[i]`` and ``b[i]`` can share by the sizes of their ranges."""
    widths = np.array([len(x) for x in ranges])
    width, most = np.minimum(widths[a], widths[b]), np.zeros(len(a), np.int64)
    for w in np.unique(width):
        pairs = np.flatnonzero(width == w)
        used, index = np.unique(np.concatenate((a[pairs], b[pairs])), return_inverse=True)
        # neighbouring ranges of a longer document are added up to as many as the shorter one has
        sizes = np.stack([ranges[i].reshape(w, -1).sum(axis=1, dtype=np.uint16) for i in used])
        step = max(1, SIZES // int(w))
        for k in range(0, len(pairs), step):
            x, y = index[:len(pairs)][k:k + step], index[len(pairs):][k:k + step]
            most[pairs[k:k + step]] = np.minimum(sizes[x], sizes[y]).sum(axis=1, dtype=np.int64)
    return most


def _rows(common: tuple[np.ndarray, np.ndarray]):
    """Make the function that turns texts into nodes with their sizes and rarest shingles."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = common
        for batch in batches:
            for first, end, units, bounds in words.slices(batch.column(1)):
                grams, at = words.shingles(units, bounds)
                sizes = np.diff(at)
                row = np.repeat(np.arange(len(sizes)), sizes)
                ranges = np.bincount(row * RANGES + (grams >> np.uint64(58)).astype(np.int64),
                                     minlength=len(sizes) * RANGES)
                ranges = np.minimum(ranges, 65535).astype(np.uint16).reshape(-1, RANGES)
                fine = [_fine_ranges(grams[a:b]) if b - a > RANGES * IN_RANGE else None for a, b in zip(at[:-1], at[1:])]
                count = np.zeros(len(grams), np.uint16)
                if len(known):
                    place = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                    count = np.where(known[place] == grams, counts[place], count)
                nodes, rare = [], []
                for a, b in zip(at[:-1], at[1:]):
                    own = grams[a:b]
                    keep = len(own) + PERCENT * len(own) // -100 + 1 if len(own) else 0
                    nodes.append(_node(own))
                    rare.append(own[np.argsort(count[a:b], kind="stable")[:keep]].view(np.int64))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[first:end], pa.array(sizes), pa.array(nodes, pa.int64()),
                    pa.array([x.tobytes() for x in ranges], pa.binary()), pa.array(fine, pa.binary()),
                    pa.ListArray.from_arrays(
                        np.concatenate(([0], np.cumsum([len(x) for x in rare]))).astype(np.int32),
                        np.concatenate(rare))],
                    ["doc_id", "n_shingles", "node", "ranges", "fine", "rare"])
    return rows


def _overlap_needed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Shared shingles from which sets of these sizes link."""
    return -(-PERCENT * (a + b) // (100 + PERCENT))


def _exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the texts of two columns, row by row, where they share enough shingles."""
    def sets(column: pa.Array) -> Iterator[np.ndarray]:
        for _, _, units, bounds in words.slices(column):
            grams, at = words.shingles(units, bounds)
            yield from (grams[a:b] for a, b in zip(at[:-1], at[1:]))

    for batch in batches:
        # few texts are in the second column, each many times
        other = batch.column(1).dictionary_encode()
        centres = list(sets(other.dictionary))
        found = [(_node(x), _node(y)) for x, y in zip(sets(batch.column(0)), map(
            centres.__getitem__, other.indices.to_pylist()))
            if len(np.intersect1d(x, y, assume_unique=True)) >= _overlap_needed(len(x), len(y))]
        a, b = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _stars(known: DataFrame, nodes: DataFrame, large: DataFrame) -> DataFrame:
    """Links of the nodes in large columns to the first node of one or two of these columns.

    The lists of documents are written before their texts are fetched. Their sizes are then known, and
    a short list is sent to the texts, so that the texts of all other documents stay where they are.
    """
    pairs = stored(large.groupBy("node").agg(F.array_distinct(F.array(
        F.min("low"), F.max_by("low", F.struct("n", "low")))).alias("low")).select(
        "node", F.explode("low").alias("centre")).where("node <> centre")
        .join(nodes, "node").select("doc_id", "centre"), "pairs")
    listed = stored(pairs.select(F.col("centre").alias("node")).distinct().join(nodes, "node"), "listed")
    centres = stored(known.join(listed, "doc_id").select(F.col("node").alias("centre"), F.col("text").alias("other"))
                     .dropDuplicates(["centre"]), "centres")
    return known.join(pairs, "doc_id").join(centres, "centre").select("text", "other").mapInArrow(
        _exact, "a long, b long")


def paired_blocks(members: DataFrame, size: int) -> DataFrame:
    """Cut each ``group`` into blocks of about ``size`` nodes and pair the blocks as ``at``.

    Any two nodes of a group with different ``label`` meet in a pair of blocks. The nodes of its most
    common label have blocks of their own, which are not paired with each other.
    """
    shapes = members.groupBy("group", "label").agg(F.count("*").alias("n")).groupBy("group").agg(
        F.max(F.struct("n", "label")).alias("core"), F.sum("n").alias("n")).where("n > core.n").select(
        "group", F.col("core.label").alias("core"), F.ceil((F.col("n") - F.col("core.n")) / size).cast("int").alias("rest"),
        F.ceil(F.col("core.n") / size).cast("int").alias("inner"))
    rest, inner, inside = F.col("rest"), F.col("inner"), F.col("label") == F.col("core")
    own = F.when(inside, rest + F.pmod(F.xxhash64("node"), inner)).otherwise(
        F.pmod(F.xxhash64("node"), rest)).cast("int")
    last = F.when(inside, rest - 1).otherwise(rest + inner - 1)
    return members.join(shapes, "group").withColumn("own", own).select(
        "group", "node", F.explode(F.transform(F.sequence(F.lit(0), last), lambda k: F.struct(
            F.least("own", k).alias("i"), F.greatest("own", k).alias("j")))).alias("at"))


def _ties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie the nodes of each column that may link. Columns arrive one after another."""
    def tied(table: pa.Table) -> pa.RecordBatch:
        nodes, index = np.unique(table["node"].to_numpy(), return_inverse=True)
        sizes = table["n_shingles"].to_numpy()
        ranges = [np.frombuffer(x, np.uint16) for x in table["ranges"].to_pylist()]
        part = table["part"].to_numpy()
        new = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        lengths = np.diff(np.append(new, len(part)))
        later = np.repeat(new + lengths, lengths) - np.arange(len(part)) - 1
        ends, label = np.cumsum(later), np.arange(len(nodes))
        first = 0
        while first < len(part):
            # the rows from first to end, each with all later rows of its column
            end = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + PAIRS)))
            n = later[first:end]
            a = np.repeat(np.arange(first, min(end, len(part))), n)
            b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)
            fits = label[index[a]] != label[index[b]]
            a, b = a[fits], b[fits]
            need = _overlap_needed(sizes[a], sizes[b])
            fits = need <= np.minimum(sizes[a], sizes[b])
            a, b, need = a[fits], b[fits], need[fits]
            most = _most_shared(ranges, a, b)
            fits = (most >= need) | (np.maximum(sizes[a], sizes[b]) >= 65535)
            label = label[forest(len(nodes), np.concatenate((index[a[fits]], np.arange(len(nodes)))),
                                 np.concatenate((index[b[fits]], label)))]
            first = end
        own = label != np.arange(len(nodes))
        return pa.RecordBatch.from_arrays([pa.array(nodes[own]), pa.array(nodes[label[own]])],
                                          ["a", "b"])

    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]) if held else table
        part = held["part"].to_numpy()
        whole = int(np.searchsorted(part, part[-1])) if len(part) else 0
        if whole:
            yield tied(held[:whole])
            held = held[whole:].combine_chunks()
    if held:
        yield tied(held)


def _add_overlaps(overlap: np.ndarray, sets: list[np.ndarray]) -> None:
    """Add the number of shingles that each two of the sets share."""
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    row, column = row[shared], (np.cumsum(counts > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 2048
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (start, start + width))
        block = np.zeros((len(sets), width), np.float32)
        block[row[a:b], column[a:b] - start] = 1
        overlap += block @ block.T


def _product(table: pa.Table) -> pa.Table:
    """Accumulate the overlap counts of all texts of a task, and link them as a forest."""
    sets = []
    for first, end, units, bounds in words.slices(table["text"].combine_chunks()):
        grams, at = words.shingles(units, bounds)
        sets += [grams[a:b] for a, b in zip(at[:-1], at[1:])]
    nodes, one = np.unique(np.array([_node(x) for x in sets]), return_index=True)
    sets = [sets[i] for i in one]
    sizes = np.array([len(x) for x in sets])
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    steps = int(sizes.sum()) // COLUMNS + 1
    limits = np.array([k * ((1 << 64) // steps) for k in range(1, steps)], np.uint64)
    cuts = [np.concatenate(([0], np.searchsorted(x, limits), [len(x)])) for x in sets]
    for k in range(steps):
        _add_overlaps(overlap, [x[c[k]:c[k + 1]] for x, c in zip(sets, cuts)])
    a, b = np.nonzero(np.triu(overlap >= _overlap_needed(sizes[:, None], sizes[None, :]), 1))
    label = forest(len(nodes), a, b)
    own = label != np.arange(len(nodes))
    return pa.table({"a": nodes[own], "b": nodes[label[own]]})


def ngram_join(docs: DataFrame) -> DataFrame:
    """Group documents that share at least 80 % of their five-word shingles.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are ignored. Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id that is reachable over
    links, for each row. A row without words links with nothing. Rows with a null doc_id can't be
    named as partners: they are returned on their own, with a null component_id. Repeated rows are
    repeated in the result; rows that repeat a doc_id with another text are compared by their texts.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = docs.where("doc_id is not null")
    rows = stored(docs.mapInArrow(_rows(_common(known)), "doc_id long, n_shingles long, node long, "
                                  "ranges binary, fine binary, rare array<long>"), "nodes")
    full = rows.where("n_shingles > 0 and doc_id is not null")

    # small tables that several steps read are written, so that no step's plan repeats how they are made
    nodes = stored(full.groupBy("node").agg(F.min("doc_id").alias("doc_id")), "documents")
    one = full.join(nodes, ["node", "doc_id"], "left_semi")
    entries = one.select("node", F.explode("rare").alias("gram"))
    columns = entries.groupBy("gram").agg(F.min("node").alias("low"), F.max("node").alias("high"),
                                          F.count("*").alias("n"))
    met = stored(entries.join(columns.where("low < high").drop("high"), "gram"), "columns")
    large = met.where(F.col("n") > BLOCK)
    stars = stored(_stars(known, nodes, large), "stars")
    labels = components(stars).withColumnRenamed("component", "label")

    def labelled(members: DataFrame, group: str) -> DataFrame:
        return members.join(labels, "node", "left").select(
            F.col(group).alias("group"), "node", F.coalesce("label", "node").alias("label"))

    sizes = one.select("node", "n_shingles", "ranges", "fine").dropDuplicates(["node"])
    parts = met.where(F.col("n") <= BLOCK).select(F.col("gram").alias("part"), "node").union(
        paired_blocks(labelled(large, "gram"), BLOCK).select(F.xxhash64("group", "at"), "node"))

    def tied(parts: DataFrame, ranges) -> DataFrame:
        return (parts.join(sizes.select("node", "n_shingles", ranges.alias("ranges")), "node")
                .select("part", "node", "n_shingles", "ranges")
                .repartition("part").sortWithinPartitions("part").mapInArrow(_ties, "a long, b long"))

    def with_counts(clusters: DataFrame) -> DataFrame:
        return stored(clusters.join(clusters.groupBy("component").agg(F.count("*").alias("n")), "component"), "clusters")

    rough = with_counts(components(tied(parts, F.col("ranges")).union(stars)))
    parts = rough.where(F.col("n") <= BLOCK).select(F.col("component").alias("part"), "node").union(
        paired_blocks(labelled(rough.where(F.col("n") > BLOCK), "component"), BLOCK).select(
            F.xxhash64("group", "at"), "node"))
    sized = with_counts(components(tied(parts, F.coalesce("fine", "ranges")).union(stars)))
    small = sized.where(F.col("n") <= BLOCK).count()
    blocks = sized.where(F.col("n") <= BLOCK).select(
        "node", F.pmod(F.xxhash64("component"), F.lit(small // 256 + 1)).alias("cluster"),
        F.lit(True).alias("small"), F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")).alias("at")).union(
        paired_blocks(labelled(sized.where(F.col("n") > BLOCK), "component"), BLOCK).select(
            "node", "group", F.lit(False), "at"))
    # written before the texts are fetched, for the same reason as the lists of the stars
    listed = stored(blocks.join(nodes, "node").drop("node"), "blocks")
    links = (known.join(listed, "doc_id")
             .select("small", "cluster", "at", "text")
             .groupBy("small", "cluster", "at").applyInArrow(_product, "a long, b long"))

    groups = components(links.union(stars)).withColumnRenamed("component", "group")
    grouped = rows.select("doc_id", "n_shingles", "node").join(groups, "node", "left").withColumn(
        "group", F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0),
                        F.coalesce("group", "node")))
    least = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def document_links(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return ngram_join(spark.read.parquet(f"{sf_dir}/documents.parquet"))
