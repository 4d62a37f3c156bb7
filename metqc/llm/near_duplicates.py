"""Near-duplicate documents by HyperMinHash sketches, banding and exact verification.

A document is the set of its distinct five-word shingles. Its sketch has 256 registers. Each
covers one slice of the hash range and keeps the smallest shingle hash there in 16 bits: the
number of leading zeros and the ten bits after the first one. For candidate search, neighbouring
registers merge into one for both slices, and four of these make a band, held as one 64-bit integer.
So band keys are compressed registers themselves.

Documents with equal sets are one class; links are sought between classes only. In every band
bucket all classes are first compared with its most central one. What that leaves in
separate components is then compared with the rest of the bucket in blocks of sketches and
shingle sets. Both steps estimate the similarity from the registers, corrected for chance
collisions, and confirm the survivors on the full shingle sets. Large groups so cost few comparisons and no link
between components is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metqc.llm.components import connected_components
from metqc.llm.storage import materialise
from metqc.llm.text_bytes import mix, shingle_sets, text_slices

REGISTERS = 256
MANTISSA_BITS = 10
BLOCK = 64
BLOCK_SHINGLES = 1 << 17
SIMILARITY = 0.75

_INDEX_BITS = REGISTERS.bit_length() - 1
# Two unrelated minima fall into one register value with this probability if both sets are
# equally dense: the mean bin width is x * 2**-bits * 0.72, and the minima meet with density 1/4.
_CHANCE = 0.25 * 0.7213 / 2**MANTISSA_BITS


def registers_of(shingles: np.ndarray) -> np.ndarray:
    """The sketch of one sorted set of 64-bit hashes; an empty register is 0."""
    out = np.zeros(REGISTERS, np.uint16)
    if len(shingles):
        index = (shingles >> np.uint64(64 - _INDEX_BITS)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], index[1:] != index[:-1])))
        low = shingles[first] << np.uint64(_INDEX_BITS)
        low = (low >> np.uint64(11)) | np.uint64(1)  # 53 bits are exact as a double
        fraction, exponent = np.frexp(low.astype(np.float64))
        zeros = 53 - exponent
        mantissa = ((fraction * 2 - 1) * 2**MANTISSA_BITS).astype(np.uint16)
        out[index[first]] = ((zeros + 1).astype(np.uint16) << np.uint16(MANTISSA_BITS)) | mantissa
    return out


def band_keys(registers: np.ndarray) -> np.ndarray:
    """The bands of sketches: the first filled register of each neighbouring two, four to an integer."""
    two = registers.reshape(*registers.shape[:-1], -1, 2)
    return np.ascontiguousarray(np.where(two[..., 0] != 0, two[..., 0], two[..., 1])).view(np.int64)


def _set_hash(shingles: np.ndarray) -> int | None:
    """A 64-bit hash of the set, or None for an empty one."""
    if not len(shingles):
        return None
    total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total]))[0].astype(np.int64))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, hashes, sketches = [], [], [np.zeros((0, REGISTERS), np.uint16)]
        for _, data, offsets in text_slices(batch.column("text")):
            for shingles in shingle_sets(data, offsets):
                sizes.append(len(shingles))
                hashes.append(_set_hash(shingles))
                sketches.append(registers_of(shingles)[None])
        registers = np.concatenate(sketches)
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.int64())) for x in (band_keys(registers), registers.view(np.int64))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("doc_key"), pa.array(sizes, pa.int64()), pa.array(hashes, pa.int64()), *lists],
            ["doc_id", "doc_key", "n_shingles", "set_hash", "bands", "registers"],
        )


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, doc_key, n_shingles, set_hash, bands, registers`` for each row; no words: 0, null and empty registers.

    ``doc_key`` stands for id and text together.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    docs = docs.withColumn("doc_key", F.xxhash64("doc_id", "text"))
    return docs.mapInArrow(_sketch, "doc_id long, doc_key long, n_shingles long, set_hash long, bands array<long>, registers array<long>")


class _Block:
    """One block of sketched documents as arrays; ``sets`` holds their shingles where the block has them."""

    def __init__(self, column: pa.Array, row: int):
        cells = column.slice(row, 1).flatten()
        self.node, self.size, self.label, self.few = (cells.field(c).to_numpy(zero_copy_only=False) for c in ("set_hash", "n_shingles", "component", "few"))
        registers = np.ascontiguousarray(cells.field("registers").flatten().to_numpy(zero_copy_only=False))
        self.registers = registers.view(np.uint16).reshape(-1, REGISTERS)
        self.bands = band_keys(self.registers)
        shingles = cells.field("shingles")
        self.ends = np.concatenate(([0], np.cumsum(shingles.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))))
        self.shingles = shingles.flatten().to_numpy(zero_copy_only=False)

    def shingle_set(self, place: int) -> np.ndarray:
        return self.shingles[self.ends[place] : self.ends[place + 1]]


def _likely(few: _Block, every: _Block, band: int | None) -> Iterator[tuple[int, np.ndarray]]:
    """For each document of ``few`` those of ``every`` whose estimated similarity may reach the threshold.

    With a ``band``, a pair is compared only if that is the first one both share.
    """
    for i in range(len(few.node)):
        small, large = np.minimum(few.size[i], every.size), np.maximum(few.size[i], every.size)
        # Two of the few meet twice, once from each side.
        maybe = np.flatnonzero((every.label != few.label[i]) & (~every.few | (every.node > few.node[i])) & (small >= SIMILARITY * large))
        if band is not None:
            shared = (every.bands[maybe] == few.bands[i]) & (few.bands[i] != 0)
            maybe = maybe[shared.argmax(axis=1) == band]
        if not len(maybe):
            continue
        used = ((every.registers[maybe] | few.registers[i]) != 0).sum(axis=1)
        equal = ((every.registers[maybe] == few.registers[i]) & (few.registers[i] != 0)).sum(axis=1)
        estimate = (equal / used - _CHANCE) / (1 - _CHANCE)
        # The registers sample the union without replacement, so they err less the more of it they hold.
        union = (small + large)[maybe] / (1 + SIMILARITY)
        unseen = np.maximum(1 - used / union, 0)
        spread = 4.5 * np.sqrt(SIMILARITY * (1 - SIMILARITY) * unseen / used) + 2 / used
        yield i, maybe[estimate >= SIMILARITY - spread]


def _similar(one: np.ndarray, two: np.ndarray) -> bool:
    """Whether two sets of distinct hashes reach the threshold."""
    both = len(one) + len(two) - len(np.union1d(one, two))
    return 100 * both >= 75 * (len(one) + len(two) - both)


def _pairs(found: list[np.ndarray]) -> pa.RecordBatch:
    pairs = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
    return pa.RecordBatch.from_arrays([pa.array(pairs.min(axis=0)), pa.array(pairs.max(axis=0))], ["a", "b"])


def _likely_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs from two blocks of sketches whose estimated similarity may reach the threshold."""
    for batch in batches:
        found = []
        for row in range(batch.num_rows):
            few, every = (_Block(batch.column(c), row) for c in ("few", "all"))
            found += [np.stack([np.full(len(near), few.node[i]), every.node[near]]) for i, near in _likely(few, every, None)]
        yield _pairs(found)


def _joining_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Confirmed links of two blocks that join components which no earlier link of theirs has joined."""
    for batch in batches:
        found = []
        for row in range(batch.num_rows):
            few, every = (_Block(batch.column(c), row) for c in ("few", "all"))
            joined: dict[int, int] = {}

            def head(label: int) -> int:
                while label in joined:
                    label = joined[label]
                return label

            for i, near in _likely(few, every, batch.column("band")[row].as_py()):
                for j in near:
                    one, two = head(int(few.label[i])), head(int(every.label[j]))
                    if one != two and _similar(few.shingle_set(i), every.shingle_set(j)):
                        joined[max(one, two)] = min(one, two)
                        found.append(np.array([[few.node[i]], [every.node[j]]]))
        yield _pairs(found)


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose full shingle sets reach the threshold."""
    for batch in batches:
        sets = [(s for _, data, ends in text_slices(batch.column(c)) for s in shingle_sets(data, ends)) for c in ("text_a", "text_b")]
        keep = [_similar(one, two) for one, two in zip(*sets)]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_slices(batch.column("text")):
            sets = list(shingle_sets(data, offsets))
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("set_hash").slice(first, len(sets)), lists], ["set_hash", "shingles"])


def _own_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop rows whose text is not the one their hash stands for (an id can name several texts)."""
    for batch in batches:
        own = [_set_hash(s) for _, data, ends in text_slices(batch.column("text")) for s in shingle_sets(data, ends)]
        keep = [a == b for a, b in zip(own, batch.column("set_hash").to_pylist())]
        yield batch.select(["set_hash", "text"]).filter(pa.array(keep, pa.bool_()))


def _block_pairs(members: DataFrame) -> DataFrame:
    """``few, all, band``: the ``members`` marked as ``few`` beside all others of their buckets, in blocks."""

    def blocks(df: DataFrame, name: str) -> DataFrame:
        cell = F.struct("set_hash", "n_shingles", "component", "few", "registers", "shingles")
        size = df.groupBy("bucket").agg(F.greatest(F.count("*") / BLOCK, F.sum(F.size("shingles")) / BLOCK_SHINGLES).alias("n"))
        part = F.pmod(F.xxhash64("set_hash", F.lit(1)), F.ceil(F.col("n")))
        return df.join(size, "bucket").groupBy("bucket", "band", part.alias("part")).agg(F.collect_list(cell).alias(name)).drop("part")

    return blocks(members.where("few"), "few").join(blocks(members, "all").drop("band"), "bucket").select("few", "all", "band")


def _links_to_leaders(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Confirmed links between the leader of each bucket and its other members."""
    pairs = _block_pairs(members.withColumn("shingles", F.expr("cast(array() as array<bigint>)")))
    pairs = materialise(pairs.mapInArrow(_likely_pairs, "a long, b long").distinct(), "pairs")
    side = [texts.select(F.col("set_hash").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab"]
    return materialise(pairs.join(side[0], "a").join(side[1], "b").mapInArrow(_confirmed, "a long, b long"), "links")


def _links_between_rest(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links that join the components which are left in a bucket.

    The blocks carry the shingle sets, so a pair that turns out to be too different leaves no row,
    and a group of similar documents gives as many links as it has components to join.
    """
    wanted = texts.join(members.select("set_hash").distinct(), "set_hash", "left_semi")
    sets = materialise(wanted.mapInArrow(_shingles, "set_hash long, shingles array<long>"), "shingle-sets")
    pairs = _block_pairs(members.join(sets, "set_hash"))
    return materialise(pairs.mapInArrow(_joining_links, "a long, b long").distinct(), "links")


def _grouped(docs: DataFrame) -> DataFrame:
    """``near_duplicates`` with ``doc_key`` and a key of the group."""
    sketches = materialise(sketch_documents(docs), "sketches")
    filled = sketches.where("set_hash is not null")
    classes = filled.groupBy("set_hash").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.first("registers").alias("registers"))
    classes = materialise(classes, "classes")

    keys = classes.select("set_hash", F.posexplode("bands").alias("band", "value")).where("value <> 0")
    # Buckets with the same members need one comparison only.
    digest = F.bit_xor(F.xxhash64("set_hash")).alias("digest")
    buckets = keys.groupBy("band", "value").agg(F.count("*").alias("size"), digest)
    buckets = buckets.where("size > 1").groupBy("size", "digest").agg(F.min(F.struct("band", "value")).alias("key"))
    buckets = buckets.select("key.*", "size", F.xxhash64("key.band", "key.value").alias("bucket"))
    members = materialise(keys.join(buckets, ["band", "value"]).select("bucket", "band", "size", "set_hash"), "members")
    # A text that others were copied from shares the most buckets with them and leads each of these.
    central = members.groupBy("set_hash").agg(F.sum("size").alias("weight"))
    leaders = members.join(central, "set_hash").groupBy("bucket").agg(F.max(F.struct("weight", "set_hash"))["set_hash"].alias("leader"))
    members = materialise(members.drop("size").join(leaders, "bucket"), "led-members")

    wanted = members.select("set_hash").distinct().join(classes.select("set_hash", "doc_id"), "set_hash")
    wanted = wanted.withColumnRenamed("doc_id", "wanted_id")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["wanted_id"])).select("set_hash", "text")
    texts = materialise(texts.mapInArrow(_own_text, "set_hash long, text string").dropDuplicates(["set_hash"]), "texts")

    sketch = classes.select("set_hash", "n_shingles", "registers")
    alone = members.join(sketch, "set_hash").withColumn("component", F.col("set_hash")).withColumn("few", F.expr("set_hash = leader"))
    links = _links_to_leaders(alone, texts)
    groups = connected_components(links)

    labelled = members.join(groups.withColumnRenamed("node", "set_hash"), "set_hash", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "set_hash"))
    heads = labelled.where("set_hash = leader").select("bucket", F.col("component").alias("head"))
    labelled = materialise(labelled.join(heads, "bucket").withColumn("few", F.expr("component <> head")).drop("head"), "labelled")
    unlinked = labelled.join(labelled.where("few").select("bucket").distinct(), "bucket", "left_semi").join(sketch, "set_hash")
    groups = connected_components(links.union(_links_between_rest(unlinked, texts)))

    named = filled.select("doc_id", "set_hash").join(groups.withColumnRenamed("node", "set_hash"), "set_hash", "left")
    named = named.groupBy(F.coalesce("component", "set_hash").alias("component")).agg(F.min("doc_id").alias("component_id"))
    result = sketches.drop("bands", "registers").join(groups.withColumnRenamed("node", "set_hash"), "set_hash", "left")
    result = result.withColumn("component", F.coalesce("component", "set_hash")).join(named, "component", "left")
    component = F.when(F.col("set_hash").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    group = F.coalesce("component", "doc_key").alias("group")
    return result.select("doc_id", "doc_key", group, "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of 0.75 or more.

    Returns one row per input row: ``doc_id, n_shingles, component_id, kept``. ``component_id``
    is the smallest ``doc_id`` reachable over links, ``kept`` whether it is the row's own. Null
    and blank texts have no shingles and stand alone. Repeated rows get equal results. Rows
    with a null ``doc_id`` take part; a group of only such rows has a null ``component_id`` and
    keeps them. Other columns are ignored; an empty table gives an empty result.
    """
    return _grouped(docs).select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that of the smallest ``doc_id``.

    Repeated rows are one document. Columns stay as they are.
    """
    kept = _grouped(docs).where("kept").groupBy("group").agg(F.min("doc_key").alias("_key")).select("_key")
    key = F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.withColumn("_key", key).join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")
