"""Near-duplicate documents by the Jaccard similarity of their 5-word shingles.

The join is exact.  Two sets of sizes a and b with a similarity of at least 3/4
differ in at most (a + b) / 7 elements.  The shingles are dealt to parts by hash
and each part is folded into a parity signature, the XOR of its hashes.  A
differing shingle spoils one part, so among any (a + b) / 7 + 1 parts that a
document fills, at least one has the same signature in every document it links
to.  Each document therefore publishes only that many, those with most shingles
first, in an order that all documents share.  The number of parts depends on the
band of sizes; documents near the end of a band also publish for the next one.

Documents that share a signature are compared by parity bit sketches, whose
Hamming distance never exceeds the true difference, and the rest by their whole
sets.  Large groups are first linked through their most central member; afterwards only members
that are still apart are compared, so groups of copies cost no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludoscope.llm.components import connected_components
from ludoscope.llm.files import store
from ludoscope.llm.words import mix64, window_hashes, word_hashes
from ludoscope.session import ensure_checkpoint_dir, ship_package

SHINGLE = 5
#: Smallest set size of each band; sets below the second one use single shingles as parts.
BANDS = [1, *(27 << k for k in range(32))]
#: Groups up to this size are compared pair by pair, larger ones through a member first.
SMALL_GROUP = 8
#: Members of a large group that are compared with as many others in one task.
TILE = 4096
#: Bytes of text whose signatures are matched in one task, and signatures packed at a time.
BUCKET_TEXT, PACKED = 10 << 20, 1 << 20
#: Largest list of documents, in bytes, that is sent whole to every executor.
BROADCAST_BYTES = 32 << 20


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles; one for a text of fewer words, none without words."""
    words = word_hashes((text or "").encode().lower())  # lower-cases A to Z only
    return np.unique(window_hashes(words, min(SHINGLE, len(words)))) if len(words) else words


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    shared = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * shared >= 75 * (len(a) + len(b) - shared)


def bit_sketch(shingles: np.ndarray) -> bytes:
    """Parity of the number of shingles in each of at least four slots for each shingle."""
    bits = max(256, 4 << (len(shingles) - 1).bit_length())
    slots = (shingles >> np.uint64(20)).astype(np.int64) & (bits - 1)
    return np.packbits(np.bincount(slots, minlength=bits) & 1).tobytes()


def fold(sketch: bytes, size: int) -> np.ndarray:
    """A sketch with fewer slots of the same set."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, size // 8), axis=0)


def part_signatures(shingles: np.ndarray, band: int, count: int) -> np.ndarray:
    """The first ``count`` parity signatures of the set for a band, in the common order.

    The top bits of a signature hold the number of shingles in its part, so that
    parts with many, which are the most telling, come first.
    """
    if band == 0:
        keys = mix64(shingles) | np.uint64(15 << 60)
    else:
        # About 1 to 2 shingles a part; fewer for small sets, which might else fill too few parts.
        dealt = BANDS[band + 1] if band == 1 else BANDS[band]
        parts = (mix64(shingles + np.uint64(band)) >> np.uint64(32)) % np.uint64(dealt)
        order = np.argsort(parts)
        parts, shingles = parts[order], shingles[order]
        starts = np.flatnonzero(np.diff(parts, prepend=parts[:1] + np.uint64(1)))
        held = np.minimum(np.diff(np.append(starts, len(parts))), 15).astype(np.uint64)
        parity = np.bitwise_xor.reduceat(shingles, starts)
        keys = mix64(parity + parts[starts] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band))
        keys = (keys >> np.uint64(4)) | ((np.uint64(15) - held) << np.uint64(60))
    return np.partition(keys, count - 1)[:count] if count < len(keys) else keys


def published_signatures(shingles: np.ndarray) -> np.ndarray:
    """All signatures under which a set can meet those it is similar to."""
    n = len(shingles)
    band = int(np.searchsorted(BANDS, n, "right")) - 1
    largest = 4 * n // 3
    within = min(largest, BANDS[band + 1] - 1)
    made = [part_signatures(shingles, band, (n + within) // 7 + 1)]
    if largest > within:
        made.append(part_signatures(shingles, band + 1, (n + largest) // 7 + 1))
    return np.concatenate(made)


def _set_id(shingles: np.ndarray) -> int:
    """Equal sets have equal ids; n different sets share one with a chance of n^2 / 2^65."""
    return int(mix64(np.array([mix64(shingles).sum() + np.uint64(len(shingles))]))
               .view(np.int64)[0])


def _batch(rows: int, **columns: pa.Array) -> pa.RecordBatch:
    """A batch of published rows; columns that are not given are null."""
    kinds = {"bucket": pa.int32(), "id": None, "n": pa.int64(), "node": pa.int64(),
             "sketch": pa.binary(), "packed": pa.binary()}
    return pa.RecordBatch.from_arrays(
        [columns[c] if c in columns else pa.nulls(rows, kind) for c, kind in kinds.items()],
        names=list(kinds))


def _pack(nodes: list[int], keys: list[np.ndarray], buckets: int, kind: pa.DataType) -> pa.RecordBatch:
    """The signatures of many documents, packed for each bucket."""
    owner = np.repeat(np.arange(len(nodes)), [len(k) for k in keys])
    flat = np.concatenate(keys)
    bucket = (mix64(flat) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    used, packed = np.flatnonzero(np.diff(cuts)), []
    for b in used:
        rows = order[cuts[b]:cuts[b + 1]]
        own, counts = np.unique(owner[rows], return_counts=True)
        packed.append(np.concatenate((
            [len(own)], np.array(nodes, np.int64)[own], counts, flat[rows].view(np.int64)))
            .astype(np.int64).tobytes())
    return _batch(len(used), bucket=pa.array(used, pa.int32()),
                  packed=pa.array(packed, pa.binary()), id=pa.nulls(len(used), kind))


def _publish(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """A row for each document, and packed signatures for each bucket."""
    seen: set[int] = set()  # copies within a task publish once
    nodes, keys, held, kind = [], [], 0, None
    for batch in batches:
        kind = batch.column(0).type
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            sizes, ids, sketches = [], [], []
            for text in part.column(1):
                shingles = shingle_set(text.as_py())
                sizes.append(len(shingles))
                ids.append(_set_id(shingles) if len(shingles) else None)
                new = len(shingles) > 0 and ids[-1] not in seen
                sketches.append(bit_sketch(shingles) if new else None)
                if new:
                    seen.add(ids[-1])
                    nodes.append(ids[-1])
                    keys.append(published_signatures(shingles))
                    held += len(keys[-1])
            bucket = pa.array(np.arange(part.num_rows) % buckets, pa.int32())
            yield _batch(part.num_rows, bucket=bucket, id=part.column(0), n=pa.array(sizes, pa.int64()),
                         node=pa.array(ids, pa.int64()), sketch=pa.array(sketches, pa.binary()))
            if held >= PACKED:
                yield _pack(nodes, keys, buckets, kind)
                nodes, keys, held = [], [], 0
    if nodes:
        yield _pack(nodes, keys, buckets, kind)


def _match(rows: pa.Table) -> pa.Table:
    """Document rows as they are, and what the signatures of one bucket tell.

    A pair that shares signatures has their number as ``shared``; a member of a
    large group has its signature as ``a`` and null there.
    """
    found = pa.Table.from_pandas(_match_signatures(rows["packed"].drop_null().to_pylist()),
                                 preserve_index=False)
    docs = rows.filter(pc.is_null(rows["packed"])).select(["id", "n", "node", "sketch"])
    empty = {name: pa.nulls(len(docs), pa.int64()) for name in ("a", "b", "shared")}
    for name, values in empty.items():
        docs = docs.append_column(name, values)
    blank = pa.table({f.name: pa.nulls(len(found), f.type) for f in docs.schema
                      if f.name not in empty})
    for name in empty:
        blank = blank.append_column(name, found[name].cast(pa.int64()))
    return pa.concat_tables([docs, blank])


def _match_signatures(blobs: list[bytes]) -> pd.DataFrame:
    keys, nodes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for packed in blobs:
        values = np.frombuffer(packed, np.int64)
        n = values[0]
        nodes.append(np.repeat(values[1:n + 1], values[n + 1:2 * n + 1]))
        keys.append(values[2 * n + 1:])
    keys, nodes = np.concatenate(keys), np.concatenate(nodes)
    order = np.argsort(keys, kind="stable")
    again = keys[order][1:] == keys[order][:-1]
    order = order[np.append(again, False) | np.append(False, again)]  # signatures met twice
    order = order[np.lexsort((nodes[order], keys[order]))]
    keys, nodes = keys[order], nodes[order]
    new = np.append(True, (np.diff(keys) != 0) | (np.diff(nodes) != 0))[:len(keys)]
    keys, nodes = keys[new], nodes[new]
    starts = np.flatnonzero(np.append(True, np.diff(keys) != 0)[:len(keys)])
    sizes = np.diff(np.append(starts, len(keys)))
    size, first = np.repeat(sizes, sizes), np.repeat(starts, sizes)
    large = size > SMALL_GROUP
    left, right = [nodes[:0]], [nodes[:0]]
    for gap in range(1, min(SMALL_GROUP, len(keys))):
        at = np.flatnonzero(~large[gap:] & (first[gap:] == first[:len(first) - gap])) + gap
        left.append(nodes[at - gap])
        right.append(nodes[at])
    pairs = pd.DataFrame({"a": np.concatenate(left), "b": np.concatenate(right)})
    pairs = pairs.groupby(["a", "b"]).size().reset_index(name="shared")
    groups = pd.DataFrame({"a": keys[large], "b": nodes[large]})
    return pd.concat([pairs, groups]).astype({"shared": "Int64"})


def _close(a: bytes, b: bytes, n_a: int, n_b: int) -> bool:
    """False if sizes or sketches prove that two sets are not similar."""
    size = min(len(a), len(b))
    return (4 * min(n_a, n_b) >= 3 * max(n_a, n_b) and 7 * int(np.bitwise_count(
        fold(a, size) ^ fold(b, size)).sum()) <= n_a + n_b)


def _compare_group(n: np.ndarray, node: np.ndarray, component: np.ndarray, sketches: list[bytes],
                   spanning: bool) -> np.ndarray:
    """Pairs in different components whose sketches are close; sizes ``n`` ascend.

    With ``spanning`` only as many as connect the components, by shorter sketches.
    """
    size = min(map(len, sketches)) // (4 if spanning else 1)
    if max(map(len, sketches)) == size:
        bits = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(n), -1)
    else:
        bits = np.stack([fold(s, size) for s in sketches])
    component = np.unique(component, return_inverse=True)[1]
    rest = np.flatnonzero(component != np.bincount(component).argmax())
    step, found = max(1, (1 << 17) // bits.size), []
    for at in range(0, len(rest), step):
        own = rest[at:at + step]
        low, high = np.searchsorted(n, [-(-3 * n[own[0]] // 4), 4 * n[own[-1]] // 3 + 1])
        apart = np.bitwise_count(bits[own, None] ^ bits[None, low:high]).sum(2, dtype=np.int64)
        close = ((7 * apart <= n[own, None] + n[None, low:high])
                 & (component[own, None] != component[None, low:high]))
        for i, other in zip(*np.nonzero(close)):
            i, other = own[i], low + other
            if component[i] != component[other]:
                found.append((node[i], node[other]))
                if spanning:
                    component[component == component[other]] = component[i]
    return np.sort(np.array(found, np.int64).reshape(-1, 2), axis=1)


def _compare_apart(rows: pd.DataFrame, spanning: bool) -> pd.DataFrame:
    """Pairs within a group (``signature, tile, tile2``) but in different components that
    sketches let pass."""
    rows = rows.drop_duplicates(["signature", "tile", "tile2", "node"])
    rows = rows.sort_values(["signature", "tile", "tile2", "n"])
    group, n, node, component = (rows[c].to_numpy() for c in ("signature", "n", "node", "component"))
    tiles, sketches = rows[["tile", "tile2"]].to_numpy(), rows["sketch"].tolist()
    new = (np.diff(group) != 0) | (np.diff(tiles, axis=0) != 0).any(1)
    edges, pairs = [0, *(np.flatnonzero(new) + 1), len(rows)], [np.zeros((0, 2), np.int64)]
    for a, b in zip(edges, edges[1:]):
        pairs.append(_compare_group(n[a:b], node[a:b], component[a:b], sketches[a:b], spanning))
    return pd.DataFrame(np.concatenate(pairs), columns=["a", "b"]).drop_duplicates()


def _verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose whole sets are similar."""
    @F.pandas_udf("boolean")
    def check(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64))
                          for x, y in zip(a, b)], dtype=bool)

    return store(pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
                 .where(check("set_a", "set_b")).select("a", "b"))


def _centres(groups: DataFrame) -> DataFrame:
    """Pairs of each member of a large group with the group's most central member.

    The text that others were copied from shares more signatures with them than
    they do among each other, so it is a member of most groups.
    """
    weight = groups.groupBy("node").agg(F.count("*").alias("weight"))
    centre = (groups.join(weight, "node").groupBy("signature")
              .agg(F.max_by("node", F.struct("weight", "node")).alias("centre")))
    return (groups.join(centre, "signature").where("node != centre")
            .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"),
                    F.lit(1).cast("long").alias("shared")))


def _apart(groups: DataFrame, component: DataFrame, sketched: DataFrame, spanning: bool,
           buckets: int) -> DataFrame:
    """Pairs within a group but in different components that sizes and sketches let pass."""
    members = (groups.join(component, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    divided = (members.groupBy("signature")
               .agg(F.count("*").alias("size"), F.min("component").alias("low"),
                    F.max("component").alias("high")).where("low != high")
               .select("signature", F.ceil(F.col("size") / TILE).alias("tiles")))
    own = F.pmod("node", "tiles")
    return (members.join(divided, "signature")
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
            .select("signature", F.least(own, "other").alias("tile"),
                    F.greatest(own, "other").alias("tile2"), "node", "component")
            .join(sketched, "node")
            .groupBy(F.pmod(F.xxhash64("signature", "tile", "tile2"), F.lit(buckets)).alias("cell"))
            .applyInPandas(lambda rows: _compare_apart(rows, spanning), "a long, b long").distinct())


def _whole_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, set`` for the documents (``id, text``) that ``nodes`` (``node, id``) name.

    Different texts may share an id or have none, so each set is checked against its node.
    """
    def to_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sets = [shingle_set(t) for t in rows["text"]]
            own = np.array([_set_id(s) == node for s, node in zip(sets, rows["node"])], bool)
            yield rows[["node"]].assign(set=[s.tobytes() for s in sets])[own]

    if 64 * nodes.count() <= BROADCAST_BYTES:  # a long and an id a row
        nodes = F.broadcast(nodes)
    wanted = nodes.toDF("node", "_id")
    return store(docs.join(wanted, F.col("id").eqNullSafe(F.col("_id"))).select("node", "text")
                 .mapInPandas(to_sets, "node long, set binary").dropDuplicates(["node"]))


def link_similar(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 buckets: int | None = None) -> DataFrame:
    """``key, n_shingles, component_id`` for every document.

    ``component_id`` is the smallest key that can be reached over links, the
    document's own included.  Null texts and texts without words have 0 shingles
    and no links.  Rows that share a key, or have none, are linked by their own texts.
    ``buckets`` is how many tasks share the matching of signatures; by default it grows with
    the texts, so a task needs as much memory for a large corpus as for a small one.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    if not buckets:
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        buckets = max(size // BUCKET_TEXT, int(spark.conf.get("spark.sql.shuffle.partitions")))
    kind = docs.schema["id"].dataType.simpleString()
    row = f"id {kind}, n long, node long, sketch binary"
    matched = (docs.mapInArrow(lambda batches: _publish(batches, buckets),
                               f"bucket int, {row}, packed binary")
               .repartition(buckets, "bucket").groupBy("bucket").applyInArrow(_match, f"{row}, a long, b long, shared long")
               .checkpoint())
    rows = matched.where("n is not null").select("id", "n", "node", "sketch")
    nodes = store(rows.where("node is not null").groupBy("node")
                  .agg(F.min("id").alias("id"), F.first("n").alias("n"),
                       F.max("sketch").alias("sketch")))
    sketched = nodes.select("node", "n", "sketch")
    groups = (matched.where("a is not null and shared is null")
              .select(F.col("a").alias("signature"), F.col("b").alias("node")))

    @F.pandas_udf("boolean")
    def close(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        return pd.Series([_close(*x) for x in zip(a, b, n_a, n_b)], dtype=bool)

    # Pairs that may be similar: those met in small groups or with the centre of a large one,
    # and as many more as connect all that may be similar in large groups.
    pairs = store(matched.where("shared is not null").select("a", "b", "shared").union(_centres(groups))
             .groupBy("a", "b").agg(F.sum("shared").alias("shared"))
             .join(sketched.toDF("a", "n_a", "sketch_a"), "a")
             .join(sketched.toDF("b", "n_b", "sketch_b"), "b")
             .where(close("sketch_a", "sketch_b", "n_a", "n_b")).select("a", "b", "shared"))
    unmet = _apart(groups, connected_components(pairs), sketched, True, buckets)
    pairs = store(pairs.union(unmet.withColumn("shared", F.lit(1).cast("long"))))
    maybe = connected_components(pairs).toDF("node", "maybe")
    sets = _whole_sets(docs, store(maybe.join(nodes, "node").select("node", "id")))

    # First one link for each set is verified, with the partner of most shared signatures.
    likely = (pairs.union(pairs.select("b", "a", "shared")).groupBy("a")
              .agg(F.max_by("b", F.struct("shared", "b")).alias("b"))
              .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    links = _verify(likely, sets)
    component = connected_components(links)

    # Then every pair that is still apart, among those that may be connected at all.
    inner = maybe.select(F.col("maybe").alias("signature"), "node")
    more = _verify(_apart(inner, component, sketched, False, buckets), sets)
    whole = connected_components(links.union(more))

    lowest = (nodes.select("node", "id").join(whole, "node", "left")
              .select("node", "id", F.coalesce("component", "node").alias("component")))
    smallest = lowest.groupBy("component").agg(F.min("id").alias("component_id"))
    answer = lowest.join(smallest, "component").select("node", "component_id")
    return (rows.select("id", "n", "node").join(answer, "node", "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))
