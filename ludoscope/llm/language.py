"""Language of every word of a text, and of the text, by a linear-chain CRF.

Texts often switch language between sentences or within one.  The model scores
each word by its affixes, its character n-grams and a lexicon, and the change
from one word's language to the next by learned transitions.  Forward-backward
gives every word's probability for each language; their mean over all words is
the text's.

It is trained on labelled documents that are cut into short spans and spliced
across languages, so that transitions are learned without word labels.  A batch
of texts is one long chain that starts anew at each text; the chain is cut into
equal pieces whose transfer matrices are multiplied side by side, which keeps
the result exact and the work in NumPy.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludoscope.session import ship_package

UNDETERMINED = "und"
ORDERS = (2, 3, 4)
_BUCKETS = 1 << 15
_WORDS = 1 << 17
_SPANS = 8  # parts that are taken from a long text for training
_PIECE = 1 << 19  # code points that are scored at a time
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


class Model(NamedTuple):
    languages: list[str]
    grams: np.ndarray  # order, bucket, language
    words: np.ndarray  # lexicon slot, language
    known: np.ndarray  # hash of the word in each lexicon slot, 0 if free
    first: np.ndarray  # language of a text's first word
    change: np.ndarray  # from the language of a word to that of the next


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case form of every letter by code point; 0 for all other characters."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if (c := chr(code)).isalpha():
            table[code] = ord(low) if len(low := c.lower()) == 1 else code
    return table


class Features(NamedTuple):
    starts: np.ndarray  # place before the first letter of each word
    grams: list[np.ndarray]  # bucket of the n-gram at each place, for each order; 0 for none
    words: np.ndarray  # hash of each word


def extract(codes: np.ndarray) -> Features:
    """Features of the words in an array of letters that are parted by zeros.

    n-grams may begin or end with the zero beside a word, which makes them its
    affixes.
    """
    codes = np.concatenate((np.zeros(1, np.uint32), codes, np.zeros(max(ORDERS), np.uint32)))
    n = len(codes) - max(ORDERS)
    letter = codes > 0
    starts = np.flatnonzero(~letter[:n] & letter[1:n + 1])
    grams = []
    for order in ORDERS:
        total, inside = np.zeros(n, np.uint32), np.ones(n, bool)
        for k in range(order):
            total += codes[k:n + k] * _FACTORS[k]
            if 0 < k < order - 1:
                inside &= letter[k:n + k]
        if order == 2:
            inside = letter[:n] | letter[1:n + 1]
        grams.append(np.where(inside, (total >> np.uint32(13)) % np.uint32(_BUCKETS - 1) + 1, 0)
                     .astype(np.int32))
    if not len(starts):
        return Features(starts, grams, np.zeros(0, np.uint64))
    places = np.arange(n) - np.repeat(starts, np.diff(np.append(starts, n)), axis=0) \
        if starts[0] == 0 else None
    if places is None:
        places = np.arange(n)
        places[starts[0]:] -= np.repeat(starts, np.diff(np.append(starts, n)))
    spread = codes[:n].astype(np.uint64) * (places.astype(np.uint64) * np.uint64(2) + np.uint64(1))
    spread = (spread + np.uint64(0x9E37)) * spread * np.uint64(0x9E3779B97F4A7C15)
    return Features(starts, grams, np.add.reduceat(spread, starts) | np.uint64(1))


def _slot(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(40)).astype(np.int64) % _WORDS


def score_words(model: Model, features: Features) -> np.ndarray:
    """Score of every word for every language."""
    if not len(features.starts):
        return np.zeros((0, len(model.languages)), np.float32)
    at_place = sum(table[index] for table, index in zip(model.grams, features.grams))
    slots = _slot(features.words)
    lexicon = np.where((model.known[slots] == features.words)[:, None], model.words[slots], 0)
    return np.add.reduceat(at_place, features.starts) + lexicon


def run_chain(scores: np.ndarray, first: np.ndarray, change: np.ndarray, begins: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each word's language, and expected counts of each change.

    ``begins`` marks the first word of each text; the first word must be one.
    """
    n, k = scores.shape
    length = max(1, int(np.sqrt(n)))
    pieces = -(-n // length)
    pad = pieces * length - n
    emit = np.exp(scores - scores.max(1, keepdims=True)).astype(np.float64)
    emit = np.concatenate((emit, np.ones((pad, k)))).reshape(pieces, length, k)
    new = np.concatenate((begins, np.ones(pad, bool))).reshape(pieces, length, 1)
    move, start = np.exp(change), np.exp(first)

    transfer = np.broadcast_to(np.eye(k), (pieces, k, k))
    for t in range(length):
        fresh = transfer.sum(2, keepdims=True) * start
        transfer = np.where(new[:, t, :, None], fresh, transfer @ move) * emit[:, t, None]
        transfer = transfer / transfer.max((1, 2), keepdims=True)
    before, after = np.ones((pieces, k)), np.ones((pieces + 1, k))
    for c in range(1, pieces):
        state = before[c - 1] @ transfer[c - 1]
        before[c] = state / state.sum()
    for c in range(pieces - 1, 0, -1):
        state = transfer[c] @ after[c + 1]
        after[c] = state / state.sum()

    forward, backward = np.empty_like(emit), np.empty_like(emit)
    state = before
    for t in range(length):
        state = np.where(new[:, t], start, state @ move) * emit[:, t]
        state = state / state.sum(1, keepdims=True)
        forward[:, t] = state
    state = after[1:]
    for t in range(length - 1, -1, -1):
        backward[:, t] = state
        state = np.where(new[:, t], 1.0, (emit[:, t] * state) @ move.T)
        state = state / state.sum(1, keepdims=True)
    forward, backward, emit = (x.reshape(-1, k)[:n] for x in (forward, backward, emit))
    chance = forward * backward
    chance /= chance.sum(1, keepdims=True)
    inner = np.flatnonzero(~begins)
    ahead = emit[inner] * backward[inner]
    total = ((forward[inner - 1] @ move) * ahead).sum(1, keepdims=True)
    return chance, move * (forward[inner - 1].T @ (ahead / total))


def read_letters(text: str) -> np.ndarray:
    return _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]


def train(texts: list[str], languages: list[str], epochs: int = 30, rate: float = 0.3,
          seed: int = 0) -> Model:
    """Fit the model to texts with one language each, spliced into mixed text."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    k = len(names)
    spans, gold = [], []
    for text, language in zip(texts, languages):
        codes = read_letters(text)
        words = np.flatnonzero((codes[1:] > 0) & (codes[:-1] == 0)) + 1
        cuts = words[np.cumsum(rng.integers(5, 40, len(words) // 5 + 1)).clip(max=len(words) - 1)] \
            if len(words) else []
        for part in np.split(codes, np.unique(cuts).astype(int)):
            spans.append(np.append(part, 0).astype(np.uint32))
            gold.append(names.index(language))
    order = rng.permutation(len(spans))
    features = extract(np.concatenate([np.zeros(1, np.uint32), *(spans[i] for i in order)]))
    counts = [len(extract(spans[i]).starts) for i in order]
    truth = np.repeat(np.array([gold[i] for i in order], int), np.array(counts, int))
    n = len(truth)
    model = Model(names, np.zeros((len(ORDERS), _BUCKETS, k), np.float32),
                  np.zeros((_WORDS, k), np.float32), np.zeros(_WORDS, np.uint64),
                  np.zeros(k), np.zeros((k, k)))
    if not n:
        return model
    distinct, seen = np.unique(features.words, return_counts=True)
    lexicon = distinct[seen >= 3]
    model.known[_slot(lexicon)] = lexicon
    listed = model.known[_slot(features.words)] == features.words
    begins = np.zeros(n, bool)
    begins[::200] = True
    exact = np.eye(k)[truth]
    inner = np.flatnonzero(~begins)
    changes = exact[inner - 1].T @ exact[inner]
    owner = np.repeat(np.arange(n), np.diff(np.append(features.starts, len(features.grams[0]))))
    skipped = features.starts[0]
    tables = [*model.grams, model.words, model.first, model.change]
    squares = [np.full(t.shape, 1e-2, np.float32) for t in tables]
    for _ in range(epochs):
        chance, expected = run_chain(score_words(model, features), model.first, model.change, begins)
        error = exact - chance
        steps = [np.stack([np.bincount(g[skipped:], error[owner, j], _BUCKETS)
                           for j in range(k)], 1) for g in features.grams]
        for step in steps:
            step[0] = 0
        steps.append(np.stack([np.bincount(_slot(features.words)[listed], error[listed, j], _WORDS)
                               for j in range(k)], 1))
        steps += [error[begins].sum(0), changes - expected]
        for table, square, step in zip(tables, squares, steps):
            step = step - 0.1 * table  # keeps weights of rare features small
            square += step ** 2
            table += (rate * step / np.sqrt(square)).astype(table.dtype)
    return model


def label_words(model: Model, text: str) -> list[tuple[str, float]]:
    """Most likely language of each word (run of letters) of one text, with its probability."""
    scores = score_words(model, extract(read_letters(text)))
    if not len(scores):
        return []
    chance, _ = run_chain(scores, model.first, model.change, np.arange(len(scores)) == 0)
    return [(model.languages[i], float(row[i])) for row, i in zip(chance, chance.argmax(1))]


def predict_texts(model: Model, texts: list[str | None]) -> list[tuple[str, float]]:
    """Language of each text with the mean probability of its words for it."""
    scores, sizes, held, room = [], [], [], 0

    def flush():
        if held:
            scores.append(score_words(model, extract(np.concatenate(held))))
            held.clear()

    for text in texts:
        codes, words = read_letters(text or ""), 0
        while len(codes):  # long texts in pieces that end between words
            end = min(len(codes), _PIECE)
            while end < len(codes) and codes[end]:
                gaps = np.flatnonzero(codes[end:end + _PIECE] == 0)
                end = end + int(gaps[0]) if len(gaps) else min(len(codes), end + _PIECE)
            part, codes = codes[:end], codes[end:]
            words += int(np.count_nonzero((part > 0) & (np.append(0, part[:-1]) == 0)))
            held.append(np.append(part, 0).astype(np.uint32))
            room += len(part)
            if room > _PIECE:
                flush()
                room = 0
        sizes.append(words)
    flush()
    sizes = np.array(sizes)
    answer = [(UNDETERMINED, 0.0)] * len(texts)
    if not sizes.sum() or not model.languages:
        return answer
    some = np.flatnonzero(sizes)
    begins = np.zeros(sizes.sum(), bool)
    offsets = np.cumsum(sizes[some]) - sizes[some]
    begins[offsets] = True
    chance, _ = run_chain(np.concatenate(scores), model.first, model.change, begins)
    means = np.add.reduceat(chance, offsets) / sizes[some, None]
    for i, row in zip(some, means):
        answer[i] = model.languages[row.argmax()], float(min(1.0, row.max()))
    return answer


def take_spans(text: Column, longest: int) -> Column:
    """The text, or evenly spaced spans of it if it has more than ``longest`` characters."""
    length, size = F.char_length(text), longest // _SPANS - 1
    start = lambda i: (F.floor((length - size) * i / (_SPANS - 1)) + 1).cast("int")
    spans = [F.substring(text, start(i), F.lit(size)) for i in range(_SPANS)]
    return F.when(length <= longest, text).otherwise(F.concat_ws("\n", *spans))


def sample_labelled(labelled: DataFrame, per_language: int, longest: int, key: str) -> DataFrame:
    """About ``per_language`` documents of each language, chosen by a hash of their key."""
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    place = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) / (1 << 30)
    chosen = F.lit(False)
    for language, n in counts.items():
        chosen = chosen | ((F.col("lang") == language) & (place < per_language / n))
    return usable.where(chosen).select("lang", take_spans(F.col("text"), longest).alias("text"))


def learn_languages(labelled: DataFrame, per_language: int = 60, longest: int = 20_000,
                    key: str = "doc_id") -> Model:
    """Train on a sample of ``key, text, lang`` rows.

    The sample is bounded: about ``per_language`` documents of each language, and
    spans of ``longest`` characters in all from longer texts.  Rows without a text or language are not used.
    """
    rows = sorted(sample_labelled(labelled, per_language, longest, key).collect())
    return train([r["text"] for r in rows], [r["lang"] for r in rows])


def predict_languages(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) from every whole text.

    Null texts and texts without letters are ``und`` with score 0, as is
    everything if the model was trained on nothing.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        own, found = Model(*shared.value), []
        for at in range(0, len(texts), 500):
            found += predict_texts(own, texts.iloc[at:at + 500].tolist())
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    # A later filter on the answer would else be moved below it and predict every text again.
    once = predict.asNondeterministic()
    return (docs.drop("lang_pred", "score").withColumn("_p", once(text))
            .select("*", "_p.*").drop("_p"))
