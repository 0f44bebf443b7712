"""Quality rules whose cutoffs come with a bound on wrongly rejected documents.

Hand-set limits drop good text in languages they were not made for.  Here each
stratum (by default each language) gets its cutoffs from labelled documents: they
are allowed only if an exact binomial test shows that together they reject at most
a stated share of good documents.  The error level is divided among all tests, so
the bounds hold together.  Strata with few labels share a rule that is tested on
the labels of all.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludoscope.llm.words import IS_SPACE, window_hashes, word_hashes
from ludoscope.session import ensure_checkpoint_dir, ship_package

FEATURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WINDOW = 8
#: Signals are compared with cutoffs in steps of one percent, up to this many.
STEPS = 1000
#: Documents without a label that are needed to order the cutoffs of a stratum.
LEAST_REST = 100
#: Stands for all strata together.
POOLED = "all"

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_SPACES = " \t\n\v\f\r"

#: What the rules look at; a document is rejected above the cutoff of any signal.
SIGNALS = {
    "symbol_share": "n_symbols / greatest(n_words, 1)",
    "dup_line_share": "10 * n_dup_lines / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1) / 4",
}


def count_repeat_words(words: np.ndarray) -> int:
    """Words inside a window of 8 words that is found at least twice in the text."""
    windows = window_hashes(words, WINDOW)
    if not len(windows):
        return 0
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    repeated = np.zeros(len(windows), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    change = np.zeros(len(words) + 1, np.int64)
    change[:len(windows)] += repeated
    change[WINDOW:WINDOW + len(windows)] -= repeated
    return int(np.count_nonzero(np.cumsum(change)))


def measure_text(text: str | None) -> tuple[int, int, int, int, int]:
    """The values of ``FEATURES`` for one text; all 0 for null or blank text."""
    if not text:
        return 0, 0, 0, 0, 0
    data = text.encode()
    array = np.frombuffer(data, np.uint8)
    words = word_hashes(data)
    seen, dup_lines = set(), 0
    for line in text.split("\n"):
        if line.strip(_SPACES):
            dup_lines += line in seen
            seen.add(line)
    starts = (array & 0xC0) != 0x80  # first bytes of code points
    return (len(words), int(np.count_nonzero(starts & ~IS_SPACE[array])),
            int(np.count_nonzero(_SYMBOLS[array])), dup_lines, count_repeat_words(words))


def measure_documents(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` and the features of every whole text, checkpointed."""
    ensure_checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)

    @F.pandas_udf(", ".join(f"{name} long" for name in FEATURES))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure_text(t) for t in texts], columns=FEATURES, dtype="int64")

    return (docs.select(*keep, measure(text).alias("_f"))
            .select(*keep, "_f.*").checkpoint())


def binomial_tail(k: int, n: int, p: float) -> float:
    """Probability of at most ``k`` hits in ``n`` trials of chance ``p``."""
    logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
            + i * math.log(p) + (n - i) * math.log1p(-p) for i in range(k + 1)]
    return min(1.0, math.fsum(math.exp(x) for x in logs))


def choose_cutoff(steps: np.ndarray, good: np.ndarray, bad: np.ndarray, risk: float,
                  error: float) -> int | None:
    """The cutoff that best parts bad from good among those proven to be safe.

    Cutoffs are tested from the loosest to the strictest and testing stops at
    the first that is not proven, so this sequence needs no further correction.
    None if even the loosest is unproven, or if no safe cutoff rejects any bad
    document.
    """
    n_good, n_bad = int(good.sum()), int(bad.sum())
    if not n_good or not n_bad:
        return None
    order = np.argsort(-steps)
    hit_good = hit_bad = 0
    best, gain = None, 0.0
    for at in order:  # rejecting this step and all above it
        hit_good, hit_bad = hit_good + int(good[at]), hit_bad + int(bad[at])
        if binomial_tail(hit_good, n_good, risk) > error:
            break
        if hit_bad / n_bad - hit_good / n_good > gain:
            best, gain = int(steps[at]) - 1, hit_bad / n_bad - hit_good / n_good
    return best


def _step(signal: str):
    return F.least(F.ceil(100 * F.expr(SIGNALS[signal])), F.lit(STEPS)).cast("int")


def order_steps(bad: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Level of every step of every signal: the higher, the surer a document is bad.

    Both arguments count documents by signal and step.  A step is worth as much
    as the best cutoff below it, which is the one that takes the largest share of
    bad documents for its share of the others.  5% are added to the latter, so that
    chance in a few documents does not put a small gain before a large one.
    """
    above = lambda counts: np.cumsum(counts[:, ::-1], 1)[:, ::-1] / max(1, counts[0].sum())
    worth = above(bad) / (above(rest) + 0.05)
    worth = np.maximum.accumulate(worth, 1)
    return np.unique(worth, return_inverse=True)[1].reshape(worth.shape)


def count_tests(good: list[int], risk: float, error: float) -> int:
    """Among how many tests the error is divided if strata have so many good labels.

    Strata that could not prove even a rule without any wrong rejection are not
    tested; they share one test on the labels of all strata.
    """
    good = sorted(good, reverse=True)
    for own in range(len(good), 0, -1):
        tests = own + (own < len(good))
        if (1 - risk) ** good[own - 1] <= error / tests:
            return tests
    return 1


def learn_cutoffs(docs: DataFrame, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """One row per ``stratum`` with a cutoff for every signal (null: no rule) and whose ``rule`` it is.

    ``docs`` holds features, ``stratum`` (never null), ``good`` (boolean, null
    without a label) and ``spare`` (true for a random half).  All signals make one
    rule: their cutoffs tighten together, in an order that is set by the bad
    documents and those without a label, so that the good ones are free to test
    it.  Where fewer than ``LEAST_REST`` have no label, the spare half of the good
    ones takes their place and is left out of the test.

    With probability 1 - ``error`` every stratum with enough labels loses at most
    the share ``risk`` of its good documents.  The others get the rule that is
    proven to lose at most this share of the good documents of all strata together.
    ``rule`` tells these cases apart: ``own``, ``shared``, or ``none`` without any cutoff.
    """
    roles = {"rest": F.col("good").isNull(), "good": F.col("good"),
             "spare": F.col("good") & F.col("spare"), "bad": ~F.col("good")}
    counts = (docs.select("stratum", "good", "spare", F.posexplode(F.array(*map(_step, SIGNALS)))
                          .alias("signal", "step"))
              .groupBy("stratum", "signal", "step")
              .agg(*[F.count_if(role).alias(name) for name, role in roles.items()]).checkpoint())
    pooled = (counts.groupBy(F.lit(POOLED).alias("stratum"), "signal", "step")
              .agg(*[F.sum(name).alias(name) for name in roles]))

    def order(rows: pd.DataFrame) -> pd.DataFrame:
        rest, good, spare, bad = table = np.zeros((4, len(SIGNALS), STEPS + 1), np.int64)
        for counted, name in zip(table, ("rest", "good", "spare", "bad")):
            counted[rows["signal"], rows["step"]] = rows[name]
        halved = bool(rest[0].sum() < LEAST_REST)
        tested = int(good[0].sum() - halved * spare[0].sum()) if bad.any() else 0
        levels = order_steps(bad, spare if halved else rest)
        return pd.DataFrame({"stratum": rows["stratum"].iloc[:1].tolist(), "halved": halved,
                             "tested": tested, "levels": [levels.tolist()]})

    orders = (counts.unionByName(pooled).groupBy("stratum").applyInPandas(
        order, "stratum string, halved boolean, tested long, levels array<array<int>>").checkpoint())
    sizes = [r["tested"] for r in orders.where(F.col("stratum") != POOLED).select("tested").collect()]
    share = error / count_tests(sizes, risk, error)

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        cutoff = choose_cutoff(*(rows[c].to_numpy() for c in ("level", "good", "bad")), risk, share)
        return rows[["stratum"]].head(1).assign(cutoff=pd.array([cutoff], "Int32"))

    chosen = (docs.where("good is not null")
              .select(F.explode(F.array("stratum", F.lit(POOLED))).alias("stratum"), "good", "spare",
                      F.array(*map(_step, SIGNALS)).alias("steps"))
              .join(F.broadcast(orders), "stratum").where("not (halved and good and spare)")
              .select("stratum", "good", F.array_max(F.zip_with(
                  "levels", "steps", lambda levels, step: F.get(levels, step))).alias("level"))
              .groupBy("stratum", "level")
              .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
              .groupBy("stratum").applyInPandas(choose, "stratum string, cutoff int"))
    passed = [F.size(F.filter(F.get("levels", F.lit(i)), lambda level: level <= F.col("cutoff"))) - 1
              for i in range(len(SIGNALS))]
    rules = (orders.join(chosen, "stratum", "left")
             .select("stratum", "tested", *[
                 F.when(F.col("cutoff").isNotNull() & (last < STEPS), last).alias(signal)
                 for signal, last in zip(SIGNALS, passed)]).checkpoint())
    shared = rules.where(F.col("stratum") == POOLED).first()
    few = F.pow(F.lit(1 - risk), "tested") > share
    return rules.where(F.col("stratum") != POOLED).select("stratum", few.alias("few"), *[
        F.when(few, F.lit(shared and shared[signal]).cast("int")).otherwise(F.col(signal)).alias(signal)
        for signal in SIGNALS]).withColumn(
            "rule", F.when(F.coalesce(*SIGNALS).isNull(), "none").when(F.col("few"), "shared").otherwise("own")
        ).drop("few")


def judge_documents(measured: DataFrame, labels: DataFrame, key: str = "doc_id",
                    stratum: str = "lang", risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """Add ``base_failed``, ``kept``, ``rule`` and a cutoff for each signal to measured documents.

    The base rule rejects texts under 20 words and those with over 30% of their
    words in repeated windows.  ``labels`` holds ``key`` and ``quality`` (1
    good, 0 bad, null unused); a null stratum is a stratum of its own; without
    labels only the base rule applies.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    own = F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit("null"))
    based = measured.withColumn("base_failed", failed).withColumn("_stratum", own)
    judged = labels.select(F.col(key).alias("_key"), (F.col("quality") == 1).alias("good"))
    cutoffs = learn_cutoffs(
        based.where("not base_failed").join(judged, F.col(key) == F.col("_key"), "left")
        .select(*FEATURES, F.col("_stratum").alias("stratum"), "good",
                (F.pmod(F.xxhash64(F.lit("spare"), key), F.lit(2)) == 0).alias("spare")), risk, error)
    over = F.lit(False)
    for signal in SIGNALS:
        over = over | F.coalesce(_step(signal) > F.col(signal), F.lit(False))
    cutoffs = F.broadcast(cutoffs.withColumnRenamed("stratum", "_stratum"))
    return (based.join(cutoffs, "_stratum", "left")
            .withColumns({"kept": ~F.col("base_failed") & ~over, "rule": F.coalesce("rule", F.lit("none"))})
            .drop("_stratum"))
