"""Find credentials in texts and tell live ones from widely copied examples.

Documentation is full of sample keys.  What gives them away is not their form
but their spread: an example is copied by many owners or into many repositories,
a real key stays in the few places where it leaked.  Every candidate value is hashed and its distinct
repositories and owners are counted over the whole corpus.  Values of known
forms are always reported, with that verdict; long random-looking values without
a telling name beside them are reported only if they are as rare as a real key.

Everything is DataFrame expressions.  Matches come from regular expressions;
their places follow from the lengths of the text between them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludoscope.session import ensure_checkpoint_dir

_VALUE = "A-Za-z0-9+/_.=-"
#: Kind of finding: pattern, group that holds the value, least length of the value.
KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
               rf"([{_VALUE}]+)", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "opaque": (r"[A-Za-z0-9+/_=-]{20,}", 0, 20),
}
#: Kinds that are reported only if few owners and repositories have the value.
UNNAMED = ["opaque"]
_BLOCK = 300


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often it is used and in whatever loop."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """An array folded up to each place, in blocks so that long arrays stay cheap.

    ``combine`` adds or takes the greater; numbers are not negative.
    """
    def fold(values: Column) -> Column:
        return F.aggregate(values, F.array().cast("array<int>"), lambda done, x: F.concat(
            done, F.array(combine(F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)), x))))

    def join(blocks: Column) -> Column:
        last = F.transform(blocks, lambda b: F.coalesce(F.element_at(b, -1), F.lit(0)))
        return bind(F.concat(F.array(F.lit(0)), fold(last)), lambda before: F.flatten(F.transform(
            blocks, lambda block, k: bind(F.get(before, k), lambda start: F.transform(
                block, lambda x: combine(start, x))))))

    return F.when(F.size(numbers) == 0, F.array().cast("array<int>")).otherwise(bind(
        numbers, lambda n: bind(F.transform(F.sequence(F.lit(1), F.size(n), F.lit(_BLOCK)),
                                            lambda at: fold(F.slice(n, at, _BLOCK))), join)))


def running_sums(numbers: Column) -> Column:
    """Sums of an array up to each place."""
    return running(numbers, lambda total, x: total + x)


def _find(text: Column, kind: str) -> Column:
    """Array of ``start, kind, end, value`` for the matches of one kind, in order."""
    pattern, group, least = KINDS[kind]

    def locate(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        ends = running_sums(F.zip_with(gaps, found, lambda g, m: F.char_length(g) + F.char_length(m)))
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
        spans = F.zip_with(F.zip_with(found, values, lambda m, v: F.struct(m.alias("m"), v.alias("v"))),
                           ends, lambda x, end: F.struct(
                               (end - F.char_length(x["m"])).alias("start"),
                               F.lit(list(KINDS).index(kind)).alias("kind"), end.alias("end"),
                               x["v"].alias("value")))
        return F.filter(spans, lambda s: F.char_length(s["value"]) >= least)

    enough = bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), locate)
    if kind == "opaque":  # letters of both cases and digits, as random values have
        enough = F.filter(enough, lambda s: s["value"].rlike("[a-z]") & s["value"].rlike("[A-Z]")
                          & s["value"].rlike("[0-9]"))
    return F.when(text.rlike(pattern), enough).otherwise(
        F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>"))


def candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``found``: every match of every kind, by start and then kind."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn("found", F.array_sort(F.concat(*[_find(whole, k) for k in KINDS])))


def classify_values(found: DataFrame, owner: str, repository: str, max_owners: int = 2,
                    max_repositories: int = 10) -> DataFrame:
    """``value_hash, owners, repositories, live`` for each distinct candidate value.

    A value is live if it has at most ``max_owners`` and ``max_repositories``.
    """
    return (found.select(F.explode(F.array_distinct(F.transform(
                "found", lambda s: F.xxhash64(s["value"])))).alias("value_hash"),
                F.col(owner).alias("owner"), F.col(repository).alias("repository"))
            .groupBy("value_hash", "owner", "repository").agg(F.lit(1).alias("one"))
            .groupBy("value_hash", "owner").agg(F.sum("one").alias("repositories"))
            .groupBy("value_hash").agg(F.count("*").alias("owners"),
                                       F.sum("repositories").alias("repositories"))
            .withColumn("live", (F.col("owners") <= max_owners)
                        & (F.col("repositories") <= max_repositories)))


def find_credentials(docs: DataFrame, key: str = "doc_id", owner: str = "source",
                     repository: str = "doc_id", text: str = "text",
                     max_owners: int = 2, max_repositories: int = 10) -> DataFrame:
    """``key, spans`` for every row of ``docs``; spans hold ``start, kind, end, value, live``.

    Offsets are code points, the end exclusive.  Null and empty texts have no
    spans.  Rows with equal keys and equal findings get equal spans; a null owner
    counts as one owner.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    columns = {"_key": key, "_owner": owner, "_repository": repository, "_text": text}
    found = (candidates(docs.select(*[F.col(c).alias(a) for a, c in columns.items()]), "_text")
             .drop("_text").checkpoint())
    some = found.where(F.size("found") > 0)
    live = classify_values(some, "_owner", "_repository", max_owners, max_repositories)
    unnamed = [list(KINDS).index(k) for k in UNNAMED]
    row = F.xxhash64("_key", "found").alias("_row")
    judged = (some.select(row, "found").distinct().select("_row", F.explode("found").alias("s"))
              .withColumn("value_hash", F.xxhash64("s.value"))
              .join(live.select("value_hash", "live"), "value_hash")
              .where(~F.col("s.kind").isin(unnamed) | F.col("live"))
              .groupBy("_row").agg(F.array_sort(F.collect_list(
                  F.struct("s.start", "s.kind", "s.end", "s.value", "live"))).alias("spans")))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string,live:boolean>>")
    return (found.select("_key", row).join(judged, "_row", "left")
            .select(F.col("_key").alias(key), F.coalesce("spans", none).alias("spans")))


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with ``mask`` in place of each of the ``spans`` (``start, end``, by start).

    Spans that overlap are masked as one.  The text is cut in blocks of spans first, as a
    place in a long text is found by reading up to it.
    """
    def fill(reach: Column) -> Column:
        gaps = F.filter(F.zip_with(F.concat(F.array(F.lit(0)), F.slice(reach, 1, F.size(reach) - 1)), spans,
                                   lambda done, s: F.struct(done.alias("start"), s["start"].alias("end"))),
                        lambda gap: gap["start"] <= gap["end"])
        blocks = lambda g: F.transform(F.sequence(F.lit(1), F.size(g), F.lit(_BLOCK)), lambda at: F.slice(g, at, _BLOCK))
        rewrite = lambda block: bind(F.get(block, F.lit(0))["start"], lambda first: bind(
            F.substring(text, first + 1, F.element_at(block, -1)["end"] - first),
            lambda part: F.array_join(F.transform(block, lambda g: F.concat(
                F.substring(part, g["start"] - first + 1, g["end"] - g["start"]), F.lit(mask))), "")))
        rest = F.substring(text, F.element_at(reach, -1) + 1, F.char_length(text))
        return F.concat(F.array_join(F.transform(bind(gaps, blocks), rewrite), ""), rest)

    return bind(running(F.transform(spans, lambda s: s["end"]), F.greatest), fill)


def mask_credentials(docs: DataFrame, spans: DataFrame, key: str = "doc_id", text: str = "text",
                     mask: str = "[credential]") -> DataFrame:
    """``docs`` with every live value replaced where it was found; other text is untouched.

    ``spans`` comes from ``find_credentials`` over the same documents.  Rows with the same key
    must have the same text.
    """
    place = F.struct((F.col("s.end") - F.char_length("s.value")).alias("start"), F.col("s.end").alias("end"))
    live = (spans.select(F.col(key).alias("_key"), F.explode("spans").alias("s")).where("s.live")
            .groupBy("_key").agg(F.array_sort(F.collect_set(place)).alias("_live")))
    masked = mask_spans(F.col(text), F.col("_live"), mask)
    return (docs.join(live, docs[key] == live["_key"], "left")
            .withColumn(text, F.when(F.col("_live").isNull(), F.col(text)).otherwise(masked))
            .select(*docs.columns))
