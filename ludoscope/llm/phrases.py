"""Phrases whose words occur together far more often than apart, with exact counts.

Words get numbers, so that a phrase is three of them, and a reversible mix of the
three spreads all phrases evenly.  The first part of the mix, the quotient, says where
a counter belongs; the rest, the remainder, is kept whole, so no two phrases share a
counter and every one can be turned back into its words.  Sorted by quotient, a filter
of counters needs only the steps between quotients and packs into a few bytes a phrase.
Each task counts its texts into such filters; those of the same quotients are merged.

Only words that are frequent enough to be in a counted phrase get a number.  Texts are
turned into numbers with the vocabulary of their own block, so no task or broadcast
holds the vocabulary of the corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludoscope.llm.files import store
from ludoscope.llm.words import mix64
from ludoscope.operators.encode import dense_codes
from ludoscope.session import ship_package

#: Bytes of text in a block, and at a time; phrases counted at a time, and in a shard.
_BLOCK, _SLICE, _FILTER = 1 << 23, 1 << 20, 1_500_000
#: Bits of the quotient by which filters are dealt in one exchange.
_FAN_OUT = 10
#: Pieces end at punctuation and new lines, words also at spaces and tabs.
_SEPARATORS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b"\n" * 10 + b" ")


def read_words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in lower case, some at a time, with ``\\n`` between pieces."""
    text, at = text.lower().translate(_SEPARATORS).replace(b"\n", b" \n "), 0
    while at < len(text):
        end = text.find(b" ", at + _SLICE)
        end = len(text) if end < 0 else end
        yield text[at:end].split(b" ")
        at = end


def number_words(docs: DataFrame) -> DataFrame:
    """Blocks of texts as numbers, each with its own vocabulary: ``block, tokens, words``."""
    ship_package(docs.sparkSession)
    schema = "block string, tokens binary, words array<struct<local int, lang string, word string, n long>>"
    kind = pa.struct([("local", pa.int32()), ("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())])

    def number(batches):
        blocks, numbers, known, tokens, held = count(), None, None, [], 0

        def finish():
            arrays = np.concatenate(tokens)
            seen = np.bincount(arrays, minlength=2)
            words = [(i, lang, w) for lang, own in known.items() for w, i in own.items() if i > 1]
            local = np.array([i for i, _, _ in words], np.int32)
            structs = pa.StructArray.from_arrays(
                [pa.array(local), pa.array([x for _, x, _ in words], pa.string()),
                 pa.array([w for _, _, w in words], pa.binary()).cast(pa.string()), pa.array(seen[local])],
                fields=list(kind))
            return pa.RecordBatch.from_arrays(
                [pa.array([f"{TaskContext.get().partitionId()}-{next(blocks)}"]),
                 pa.array([arrays.tobytes()], pa.binary()), pa.ListArray.from_arrays([0, len(words)], structs)],
                names=["block", "tokens", "words"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if known is None:
                    numbers = count(2)
                    known = defaultdict(lambda: defaultdict(numbers.__next__, {b"\n": 0, b"": 1}))
                own, data = known[lang], text.as_py().encode()
                for words in read_words(data):
                    ids = np.fromiter(map(own.__getitem__, words), np.int32, len(words))
                    tokens.append(ids[ids != 1])
                tokens.append(np.zeros(1, np.int32))
                held += len(data)
                if held >= _BLOCK:
                    yield finish()
                    known, tokens, held = None, [], 0
        if known:
            yield finish()

    return docs.mapInArrow(number, schema)


class PhraseCode:
    """The reversible mix of three word numbers of ``bits`` bits, at most 32."""

    def __init__(self, bits: int):
        if bits > 32:
            raise ValueError("more than 2**32 frequent words")
        self.bits, self.one = np.uint64(bits), np.uint64((1 << bits) - 1)
        self.two = np.uint64((1 << 2 * bits) - 1)

    def mix(self, a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Quotient and remainder of each phrase."""
        rest = a << self.bits | b
        quotient = c ^ (mix64(rest + np.uint64(1)) & self.one)
        return quotient, rest ^ (mix64(~quotient) & self.two)

    def restore(self, quotient: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rest = rest ^ (mix64(~quotient) & self.two)
        return rest >> self.bits, rest & self.one, quotient ^ (mix64(rest + np.uint64(1)) & self.one)

    def merge(self, quotients: np.ndarray, rests: np.ndarray, counts: np.ndarray) -> tuple:
        """Sorted counters, one for each phrase."""
        if 3 * int(self.bits) <= 64:
            order = np.argsort(quotients << (self.bits * np.uint64(2)) | rests)
        else:
            order = np.lexsort((rests, quotients))
        quotients, rests = quotients[order], rests[order]
        new = np.ones(len(order), bool)
        new[1:] = (quotients[1:] != quotients[:-1]) | (rests[1:] != rests[:-1])
        starts = np.flatnonzero(new)
        return quotients[starts], rests[starts], np.add.reduceat(counts[order], starts) if len(order) else counts


def pack(numbers: np.ndarray) -> bytes:
    """Unsigned numbers in as many bytes each as the largest needs; the first byte says how many."""
    width = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    return bytes([width]) + numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack(data: bytes) -> np.ndarray:
    width = data[0]
    wide = np.zeros(((len(data) - 1) // width, 8), np.uint8)
    wide[:, :width] = np.frombuffer(data, np.uint8, offset=1).reshape(-1, width)
    return wide.reshape(-1).view("<u8")


FILTER = "shard long, quotients binary, rests binary, counts binary"


def deal(code: PhraseCode, counters: tuple, shard_bits: int) -> pa.RecordBatch:
    """Sorted counters as one filter for each shard, a range of quotients."""
    quotients, rests, counts = counters
    shards = quotients >> np.uint64(int(code.bits) - shard_bits)
    edges = np.flatnonzero(np.diff(shards, prepend=shards[:1] ^ np.uint64(1), append=shards[-1:] ^ np.uint64(1)))
    parts = [slice(a, b) for a, b in zip(edges, edges[1:])]
    steps = lambda q: pack(np.diff(q, prepend=np.uint64(0)))
    return pa.RecordBatch.from_arrays(
        [pa.array(shards[edges[:-1]].astype(np.int64)), pa.array([steps(quotients[p]) for p in parts], pa.binary()),
         pa.array([pack(rests[p]) for p in parts], pa.binary()),
         pa.array([pack(counts[p]) for p in parts], pa.binary())],
        names=["shard", "quotients", "rests", "counts"])


def open_filters(batch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The counters of several filters, one after the other."""
    columns = [[unpack(x) for x in batch.column(n).to_pylist()] for n in ("quotients", "rests", "counts")]
    columns[0] = [np.cumsum(q, dtype=np.uint64) for q in columns[0]]
    return tuple(np.concatenate(c) if c else np.zeros(0, np.uint64) for c in columns)


def count_phrases(blocks: DataFrame, bits: int, n_words: int, least: int, size: int = _FILTER,
                  fan_out: int = _FAN_OUT) -> DataFrame:
    """``a, b, c, n`` for phrases of two words (``c`` is 0) and three that occur ``least`` times.

    ``blocks`` has ``tokens`` and, in ``ids``, the number in the corpus of each frequent word.
    Shards hold about ``size`` phrases each.  If there are many, filters are dealt to them
    in several exchanges, by more bits of the quotient each time, so they never get tiny.
    """
    shard_bits = min(bits, max(0, (2 * n_words // size).bit_length()))
    code, step = PhraseCode(bits), size // 8 + 1

    def fill(batches):
        held, waiting = 0, []

        def finish():
            quotients, rests = (np.concatenate(x) for x in zip(*waiting))
            return deal(code, code.merge(quotients, rests, np.ones(len(rests), np.uint64)), min(shard_bits, fan_out))

        for batch in batches:
            for tokens, ids in zip(batch.column("tokens"), batch.column("ids")):
                local = np.frombuffer(tokens.as_py(), np.int32)
                known = np.zeros(int(local.max(initial=0)) + 1, np.uint64)
                known[ids.values.field("local").to_numpy()] = ids.values.field("id").to_numpy()
                for at in range(0, len(local), step):
                    a = known[local[at:at + step + 2]]
                    two = np.flatnonzero((a[:-1] > 0) & (a[1:] > 0))
                    two = two[two < step]
                    b, c = a[two + 1], np.append(a, np.uint64(0))[two + 2]
                    three = np.flatnonzero(c)
                    waiting.append(code.mix(a[two], b, np.zeros_like(b)))
                    waiting.append(code.mix(a[two][three], b[three], c[three]))
                    held += len(two) + len(three)
                    if held >= size:
                        yield finish()
                        held, waiting = 0, []
        if held:
            yield finish()

    def deal_again(shard_bits):
        def run(batches):
            waiting, held, shard = [], 0, None
            for batch in batches:
                for n, own in enumerate(batch.column("shard").to_pylist()):
                    if waiting and (own != shard or held >= size):
                        yield deal(code, code.merge(*map(np.concatenate, zip(*waiting))), shard_bits)
                        waiting, held = [], 0
                    waiting.append(open_filters(batch.slice(n, 1)))
                    shard, held = own, held + len(waiting[-1][0])
            if waiting:
                yield deal(code, code.merge(*map(np.concatenate, zip(*waiting))), shard_bits)
        return run

    def merge(filters: pa.Table) -> pa.Table:
        quotients, rests, counts = code.merge(*open_filters(filters))
        often = counts >= least
        words = code.restore(quotients[often], rests[often])
        return pa.table([pa.array(x.astype(np.int64)) for x in (*words, counts[often])], names=["a", "b", "c", "n"])

    filters, dealt = blocks.select("tokens", "ids").mapInArrow(fill, FILTER), fan_out
    while dealt < shard_bits:
        dealt += fan_out
        filters = (filters.repartition("shard", F.xxhash64("rests") % 64).sortWithinPartitions("shard")
                   .mapInArrow(deal_again(min(dealt, shard_bits)), FILTER))
    return filters.groupBy("shard").applyInArrow(merge, "a long, b long, c long, n long")


def find_phrases(docs: DataFrame, least: int = 10, inside: int = 50, top: int = 2000,
                 lang: str = "lang", text: str = "text") -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the first ``top`` phrases of each language.

    Phrases have two or three words and occur ``a`` times, at least ``least``.  Cut in two,
    their parts occur ``l`` and ``r`` times; ``score`` is a million times ``a * a / (l * r)``,
    rounded down, for the cut with the lowest score (the earlier one of equal ones).  A phrase
    goes if a longer one that contains it occurs at least ``inside`` percent as often.  ``n`` is
    the number of words of the language.  A null language is ``und``, a null text is empty.
    """
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    blocks = store(number_words(texts))
    used = blocks.select("block", F.inline("words"))
    counts = used.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = store(counts.where(F.col("n") >= least).withColumn("place", F.monotonically_increasing_id()))
    part, row = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    parts = (words.agg(F.max(part)).first()[0] or 0) + 1
    words = words.select("lang", "word", "n", (row * parts + part + 1).alias("id"))
    sizes = store(used.groupBy("lang").agg(F.sum("n").alias("total")))
    largest, = words.agg(F.max("id")).first()
    total, = sizes.agg(F.sum("total")).first()

    # As many partitions as blocks, so that a task holds one or two at a time.
    parts = max(blocks.count(), 1)
    ids = (used.select("block", "local", "lang", "word").join(words, ["lang", "word"])
           .select("block", "local", "id").repartition(parts, "block")
           .groupBy("block").agg(F.collect_list(F.struct("local", "id")).alias("ids")))
    numbered = blocks.select("block", "tokens").repartition(parts, "block").join(ids.hint("merge"), "block")
    phrases = store(count_phrases(numbered,
                                  (largest or 1).bit_length(), total or 0, least))
    return rank_phrases(phrases, words, sizes, inside, top)


def rank_phrases(phrases: DataFrame, words: DataFrame, sizes: DataFrame, inside: int, top: int) -> DataFrame:
    """Score counted phrases, leave out those within longer ones and rank the rest."""
    named = lambda c: words.select(F.col("id").alias(c), F.col("word").alias(f"word_{c}"), F.col("n").alias(f"n_{c}"))
    pairs, triples = phrases.where("c = 0"), phrases.where("c > 0")
    starts, ends = (pairs.select(F.col("a").alias(x), F.col("b").alias(y), F.col("n").alias(f"n_{x}{y}"))
                    for x, y in ("ab", "bc"))
    longer = (triples.select("a", "b", "n").union(triples.select("b", "c", "n"))
              .groupBy("a", "b").agg(F.max("n").alias("longer")))
    kept = (pairs.join(longer, ["a", "b"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("n"))).drop("longer"))
    cuts = lambda *lr: F.array(*(F.struct(F.col(l).alias("l"), F.col(r).alias("r")) for l, r in lr))
    language = words.select(F.col("id").alias("a"), "lang")
    two = (kept.join(named("a"), "a").join(named("b"), "b")
           .select("a", "n", F.concat_ws(" ", "word_a", "word_b").alias("phrase"), cuts(("n_a", "n_b")).alias("cuts")))
    three = (triples.join(starts, ["a", "b"]).join(ends, ["b", "c"])
             .join(named("a"), "a").join(named("b"), "b").join(named("c"), "c")
             .select("a", "n", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"),
                     cuts(("n_a", "n_bc"), ("n_ab", "n_c")).alias("cuts")))
    # Products of counts pass 64 bits, so they are decimals.
    score = F.expr("transform(cuts, (x, k) -> struct(cast(1000000 * cast(n as decimal(15)) * cast(n as decimal(15))"
                   " div (cast(x.l as decimal(15)) * cast(x.r as decimal(15))) as long) as score, k, x.l, x.r))")
    best = (two.unionByName(three).withColumn("cut", F.array_min(score)).join(language, "a")
            .select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score"))
    # Ranked in ranges, as one language may have most phrases.
    order = [(-F.col("score")).alias("low"), (-F.col("a")).alias("rare"), "phrase"]
    ranked = dense_codes(best.select("lang", *order, "l", "r"), "lang", ["low", "rare", "phrase", "l", "r"])
    return ranked.where(F.col("code") < top).join(sizes, "lang").select(
        "lang", (F.col("code") + 1).alias("rank"), "phrase", (-F.col("rare")).alias("a"), "l", "r",
        F.col("total").alias("n"), (-F.col("low")).alias("score"))
