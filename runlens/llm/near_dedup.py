"""Near-duplicate documents by SuperMinHash signatures.

A document is its set of word shingles. SuperMinHash gives every shingle one
random permutation of the signature's places instead of an independent hash per
place, which lowers the variance of the estimate, and stops as soon as no later
place can change. Bands of the signature put similar sets into common buckets.
In a bucket each set is first compared with one centre only, so a bucket of
copies costs one comparison per member. Union-find joins what is linked, and only
the sets that are still apart from the rest of their family are compared with
all of it. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.common import ROW, numbered, text_slices, written
from runlens.llm.components import components, spanning_forest
from runlens.llm.hashing import BASE, mix64, word_hashes

BANDS, ROWS_PER_BAND = 32, 5
PLACES = BANDS * ROWS_PER_BAND
# Of the one-bit signatures of two sets at the least similarity, more than so many bits differ once in a million pairs.
BIT_SLACK = 4.9
BLOCK_NODES = 500
SKETCH = "doc_id {id}, n_shingles long, set_key binary, bands array<long>, bits array<long>"


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles of ``words`` consecutive words.

    A text with fewer words has one shingle of all of them, one without words none.
    """
    word, bounds = word_hashes(texts)
    sets, start = [], 0
    for stop in bounds:
        own = word[start:stop]
        start = stop
        n = min(words, len(own))
        shingle = np.zeros(len(own) - n + 1 if n else 0, np.uint64)
        for k in range(n):
            shingle = mix64(shingle * BASE + own[k:len(own) - n + 1 + k])
        sets.append(np.unique(shingle))
    return sets


def signatures(sets: list[np.ndarray], places: int = PLACES) -> np.ndarray:
    """SuperMinHash signatures, one row of ``places`` values per non-empty set.

    At step j a shingle visits the j-th place of its own permutation with the
    value j plus a random fraction. A set is done once all its values are below
    the next step.
    """
    count = len(sets)
    owner = np.repeat(np.arange(count), [len(s) for s in sets])
    shingle = np.concatenate(sets) if count else np.zeros(0, np.uint64)
    values = np.full(count * places, np.iinfo(np.uint64).max, np.uint64)
    steps = mix64(np.arange(1, places + 1, dtype=np.uint64))
    order = None
    for j in range(places):
        draw = mix64(shingle ^ steps[j])
        k = j + ((draw >> np.uint64(32)) % np.uint64(places - j)).astype(np.int64)
        if order is None:
            place = k
        else:
            row = np.arange(len(shingle))
            place = order[row, k].astype(np.int64)
            order[row, k] = order[row, j]
        np.minimum.at(values, owner * places + place, (np.uint64(j) << np.uint64(32)) | (draw & np.uint64(0xFFFFFFFF)))
        undone = values.reshape(count, places).max(axis=1, initial=0) >= np.uint64(j + 1) << np.uint64(32)
        stay = undone[owner]
        if not stay.any():
            break
        if order is None:
            order = np.tile(np.arange(places, dtype=np.uint8 if places <= 256 else np.int32), (int(stay.sum()), 1))
            order[np.arange(len(order)), k[stay]] = 0
        else:
            order = order[stay]
        shingle, owner = shingle[stay], owner[stay]
    return values.reshape(count, places)


def _sketches(texts: pd.Series, words: int) -> pd.DataFrame:
    sets = shingle_sets(texts.tolist(), words)
    full = [i for i, s in enumerate(sets) if len(s)]
    values = mix64(signatures([sets[i] for i in full]))
    bands = np.zeros((len(full), BANDS), np.uint64)
    for k in range(ROWS_PER_BAND):
        bands = mix64(bands * BASE + values[:, k::ROWS_PER_BAND])
    packed = np.packbits((values >> np.uint64(40)).astype(np.uint8) & 1, axis=1)
    bits = np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).copy().view(np.int64)
    keys = [np.array([s.sum(), mix64(s ^ BASE).sum()], np.uint64).tobytes() for s in sets]
    none: list = [None] * len(sets)
    out = pd.DataFrame({"n_shingles": [len(s) for s in sets], "set_key": keys, "bands": none, "bits": none})
    for name, rows in (("bands", bands.view(np.int64)), ("bits", bits)):
        column = none.copy()
        for i, row in zip(full, rows):
            column[i] = row
        out[name] = column
    return out


def _similar(a: Column, b: Column, percent: int) -> Column:
    """Whether two sets, as sorted hashes in binary form, share enough shingles."""
    @F.pandas_udf("boolean")
    def check(left: pd.Series, right: pd.Series) -> pd.Series:
        def one(x: bytes, y: bytes) -> bool:
            u, v = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            common = len(np.intersect1d(u, v, assume_unique=True))
            return 100 * common >= percent * (len(u) + len(v) - common)
        return pd.Series([one(x, y) for x, y in zip(left, right)], dtype=bool)
    return check(a, b)


def _may_be_similar(percent: int) -> Column:
    """Cheap necessary conditions on two nodes ``x`` and ``y``: set sizes, and one bit per place."""
    agree = (1 + percent / 100) / 2
    most = int(PLACES * (1 - agree) + BIT_SLACK * (PLACES * agree * (1 - agree)) ** 0.5)
    differ = sum((F.bit_count(F.col("x.bits")[i].bitwiseXOR(F.col("y.bits")[i])) for i in range(-(-PLACES // 64))),
                 F.lit(0))
    sizes = F.least("x.n", "y.n") * 100 >= F.greatest("x.n", "y.n") * percent
    return sizes & (differ <= most)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked when their shingle sets share at least ``percent``
    hundredths of their union; ``component_id`` is the smallest id that links
    reach and ``kept`` marks the document that has it. Texts without words
    (null, empty, blank) are linked with nothing. Rows that repeat an id stay
    separate rows with equal results if their texts agree. Null ids never stand
    for a component that has another id, and are kept only where none has. Other
    columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                found = _sketches(part, words)
                found.insert(0, "doc_id", batch["doc_id"].loc[part.index].to_numpy())
                yield found

    sketches = written(texts.mapInPandas(sketch, SKETCH.format(id=id_type)), "sketches")
    # A node is a distinct set; its number is fixed when the table is written.
    nodes = written(sketches.filter("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n")).withColumn(
        "node", F.monotonically_increasing_id()), "nodes")
    banded = sketches.join(nodes.select("set_key", "node", "n"), "set_key").select(
        "node", "n", "bits", F.posexplode("bands").alias("band", "bucket")).dropDuplicates(["node", "band"])
    shared = banded.groupBy("band", "bucket").agg(F.count("*").alias("size")).filter("size > 1")
    members = written(banded.join(shared, ["band", "bucket"]), "members")
    # The text that a group of copies was made from shares more and larger buckets than any copy: the best centre.
    company = members.groupBy("node").agg(F.sum("size").alias("company"))
    centres = members.join(company, "node").groupBy("band", "bucket").agg(
        F.max(F.struct("company", (-F.col("node")).alias("minus"), "node", "n", "bits")).alias("centre")).select(
        "band", "bucket", "centre.*")

    sets = _full_sets(texts, nodes.join(members.select("node").distinct(), "node", "left_semi"), words)
    stars = members.alias("x").join(centres.alias("y"), ["band", "bucket"]).filter(
        (F.col("x.node") != F.col("y.node")) & _may_be_similar(percent))
    stars = written(stars.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct(), "stars")
    links = _confirmed(stars, sets, percent)

    # A family is what candidates connect, linked or not. Across families the members of a bucket are few.
    families = components(stars).select("node", F.col("root").alias("family"))
    labelled = members.join(families, "node", "left").withColumn("family", F.coalesce("family", "node"))
    split = labelled.groupBy("band", "bucket").agg(F.min("family").alias("low"), F.max("family").alias("high")) \
        .filter("low < high").select("band", "bucket")
    apart = written(labelled.join(split, ["band", "bucket"]), "apart")
    across = apart.alias("x").join(apart.alias("y"), ["band", "bucket"]).filter(
        (F.col("x.family") < F.col("y.family")) & _may_be_similar(percent))
    more = _confirmed(across.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct(), sets, percent) \
        .unionByName(_strays(families, components(links), sets, percent))

    roots = components(links.unionByName(more))
    known = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = known.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_set = known.join(smallest, "root").select("set_key", "component_id")
    with_words = sketches.filter("n_shingles > 0").join(of_set, "set_key").select("doc_id", "n_shingles", "component_id")
    alone = sketches.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return with_words.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _full_sets(texts: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """``node, shingles`` of the given nodes, from the text of one document each."""
    wanted = nodes.select("node", "set_key", "first_id")
    found = texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["first_id"])).select("node", "set_key", "text")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                rows = batch.loc[part.index]
                keep = [(n, s.tobytes()) for n, k, s in zip(rows["node"], rows["set_key"],
                                                            shingle_sets(part.tolist(), words))
                        if np.array([s.sum(), mix64(s ^ BASE).sum()], np.uint64).tobytes() == k]
                yield pd.DataFrame(keep, columns=["node", "shingles"])

    return written(found.mapInPandas(read, "node long, shingles binary"), "sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of nodes whose full sets are similar."""
    both = pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b") \
        .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
    return written(both.filter(_similar(F.col("set_a"), F.col("set_b"), percent)).select("a", "b"), "links")


def _strays(families: DataFrame, joined: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of nodes that are not in the largest component of their family, as ``a, b``.

    Such nodes meet the whole family, block by block, so no task holds more
    than two blocks and only links leave it.
    """
    placed = families.join(joined, "node", "left").withColumn("root", F.coalesce("root", "node"))
    largest = placed.groupBy("family", "root").agg(F.count("*").alias("n")).groupBy("family").agg(
        F.max(F.struct("n", "root")).alias("top"), F.sum("n").alias("n"))
    open_families = largest.filter("top.n < n").select(
        "family", F.col("top.root").alias("main"), F.ceil(F.col("n") / BLOCK_NODES).cast("int").alias("blocks"),
        F.ceil((F.col("n") - F.col("top.n")) / BLOCK_NODES).cast("int").alias("stray_blocks"))
    rows = written(placed.join(open_families, "family").join(sets, "node"), "families")
    own = lambda blocks: F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    strays = rows.filter("root <> main").select(
        "family", "node", "root", "shingles", own("stray_blocks").alias("i"), every("blocks").alias("j"),
        F.lit(True).alias("stray"))
    others = rows.select("family", "node", "root", "shingles", every("stray_blocks").alias("i"),
                         own("blocks").alias("j"), F.lit(False).alias("stray"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        left, right = group[group["stray"]], group[~group["stray"]]
        if left.empty or right.empty:
            return pd.DataFrame({"a": [], "b": []})
        node, root = right["node"].to_numpy(), right["root"].to_numpy()
        size = right["shingles"].str.len().to_numpy() // 8
        data = np.frombuffer(b"".join(right["shingles"]), np.uint64)
        starts, found = np.cumsum(size) - size, []
        for a, a_root, raw in zip(left["node"], left["root"], left["shingles"]):
            own_set = np.frombuffer(raw, np.uint64)
            at = np.searchsorted(own_set, data).clip(max=len(own_set) - 1)
            common = np.add.reduceat((own_set[at] == data).astype(np.int64), starts)
            near = (100 * common >= percent * (len(own_set) + size - common)) & (root != a_root)
            found += [(a, b) for b in node[near]]
        return pd.DataFrame(spanning_forest(found), columns=["a", "b"], dtype="int64")

    return written(strays.unionByName(others).groupBy("family", "i", "j").applyInPandas(compare, "a long, b long"),
                   "stray-links")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", row_col: str | None = None, **options) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns.

    It is the one with the smallest id, null last. Every row is judged by its own
    text, also where ids are null or repeat. Documents without words are kept.
    ``row_col`` names a column that tells rows apart; without one, all rows are
    written once more.
    """
    rows, key = (docs, row_col) if row_col else (numbered(docs), ROW)
    place = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col(key).alias("row"))
    groups = near_duplicates(rows, id_col=key, **options).select(F.col("doc_id").alias(key), "component_id")
    groups = written(groups.join(rows.select(key, place.alias("place")), key), "groups")
    first = groups.groupBy("component_id").agg(F.min("place").alias("place")).select(F.col("place.row").alias(key))
    return rows.join(groups.join(first, key, "left_anti").select(key), key, "left_anti").select(docs.columns)
