"""Byte-pair encoding of texts as a stream, and decoding of id streams.

Byte-pair merges are applied by rank, so a token seems to depend on its whole
word.  It does not: a merge can only be upset by a merge of lower rank that
touches it, so news from the right travels a bounded way.  ``sufficient_lookahead``
computes that bound from the merge list.  The encoder reads a text window by
window and emits a token as soon as it is stable: white space follows its word,
or as many bytes as the bound.  What it holds back is never more than a window,
however long the text or a word in it may be.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models

from ludoscope.llm.files import read_file
from ludoscope.session import ship_package

#: Characters read at a time, and distinct chunks that a worker remembers.
WINDOW = 1 << 16
_CACHED = 1_000_000
#: Characters that never combine with the one before them, so normal forms can be cut there.
_CUT = re.compile("[\x00-\x7fぁ-ゖ一-鿿가-힣]")
_SPACE = re.compile(rb"[ \t-\r]")


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sufficient_lookahead(merges: list[tuple[str, str]], end: str = "") -> int:
    """Bytes after the place of a merge that can decide whether it happens, at most.

    ``merges`` is ordered by rank; ``end`` marks the last byte of a word.  A merge
    of ``x`` and ``y`` happens if no lower merge has taken a part of them, so its
    reach is that of the farthest lower merge that fits the text at any place
    within ``x y``, both ends included.  Fits are tested on the left and the right
    part of the lower merge, each for itself, which can only make the bound larger.
    """
    def symbols(token: str) -> tuple[str, ...]:
        if end and token.endswith(end):
            token = token[:-len(end)]
            return (*token[:-1], token[-1:] + end)
        return tuple(token)

    # The farthest reach of merges by their exact part, and by every part it may overlap with.
    left, left_end, right, right_start = (defaultdict(int) for _ in range(4))
    made: set[str] = set()
    bound = 0
    for first, second in merges:
        x, y = symbols(first), symbols(second)
        if any(len(s) > 1 and t not in made for s, t in ((x, first), (y, second))):
            raise ValueError(f"the merge of {first!r} and {second!r} comes before one that makes its parts")
        made.add(first + second)
        both, reach = x + y, len(y)
        for at in range(len(both) + 1):
            before, after = both[:at], both[at:]
            fits = min(max(left_end.get(before, 0), *(left.get(before[k:], 0) for k in range(at + 1))),
                       max(right_start.get(after, 0), *(right.get(after[:k], 0) for k in range(len(after) + 1))))
            if fits:
                reach = max(reach, fits + at - len(x))
        left[x], right[y] = max(left[x], reach), max(right[y], reach)
        for k in range(len(x) + 1):
            left_end[x[k:]] = max(left_end[x[k:]], reach)
        for k in range(len(y) + 1):
            right_start[y[:k]] = max(right_start[y[:k]], reach)
        bound = max(bound, reach)
    return bound


class StreamEncoder:
    """Encode texts with a word-based byte-level BPE tokenizer, in constant working memory.

    The ids are those of the library with ``add_special_tokens=False``.
    """

    def __init__(self, spec: str, lookahead: int, window: int = WINDOW):
        parts = json.loads(spec)
        model = parts["model"]
        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        self.lookahead, self.window = lookahead, max(window, 2 * lookahead + 16)
        merges = [tuple(m) for m in model["merges"]]
        # The same merges for the inside of a word, whose end is not yet in sight.
        self.inside = models.BPE(vocab=model["vocab"], merges=merges)
        self.word = models.BPE(vocab=model["vocab"], merges=merges,
                               end_of_word_suffix=model["end_of_word_suffix"] or "")
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.cache: dict[bytes, bytes] = {}

    def _learn(self, chunks: set[bytes]) -> None:
        """Encode the chunks that are not in the cache, all in one call."""
        if len(self.cache) > _CACHED:
            self.cache.clear()
        new = list(chunks - self.cache.keys())
        made = self.library.encode_batch_fast([c.decode() for c in new], add_special_tokens=False)
        for chunk, encoded in zip(new, made):
            self.cache[chunk] = array("i", encoded.ids).tobytes()

    def _stable(self, text: str, ended: bool) -> tuple[list[int], str]:
        """Ids of the stable tokens of normalised text without white space, and what is left."""
        ids: list[int] = []
        words = self.library.pre_tokenizer.pre_tokenize_str(text)
        for word, (start, end) in words:
            if ended or end + 3 <= len(text):  # contractions look two characters ahead
                ids += [t.id for t in self.word.tokenize(word)]
                continue
            data, rest = text[start:].encode(), 0
            if end == len(text):
                tokens, cut = self.inside.tokenize(word), 0
                for n, token in enumerate(tokens, 1):
                    cut += len(token.value)  # a character for each byte
                    if cut + self.lookahead + 2 > len(word):
                        break
                    if data[cut] & 0xC0 != 0x80:  # between two characters
                        stable, rest = n, cut
                if rest:
                    ids += [t.id for t in tokens[:stable]]
            return ids, data[rest:].decode()
        return ids, ""

    def _long_chunk(self, chunk: str) -> Iterator[bytes]:
        """Ids of a chunk without white space that is longer than a window."""
        for part in self.split.split(chunk) if self.split else [chunk]:
            if part in self.special:
                yield array("i", [self.special[part]]).tobytes()
                continue
            at, held = 0, ""
            while at < len(part):
                cut = _CUT.search(part, at + self.window)
                end = cut.start() if cut else len(part)
                pieces = (held + self.library.normalizer.normalize_str(part[at:end])).split(" ")
                at = end
                for piece in pieces[:-1]:  # white space beyond ASCII
                    yield array("i", self._stable(piece, True)[0]).tobytes()
                ids, held = self._stable(pieces[-1], False)
                yield array("i", ids).tobytes()
            yield array("i", self._stable(held, True)[0]).tobytes()

    def windows(self, text: bytes) -> Iterator[list[bytes]]:
        """The white-space separated chunks of a UTF-8 text, one window at a time."""
        at = 0
        while len(text) - at > self.window:
            end = at + self.window
            while end > at and text[end - 1] not in b" \t\n\v\f\r":
                end -= 1
            if end == at:  # one chunk fills the window
                space = _SPACE.search(text, at + self.window)
                end = space.start() if space else len(text)
            yield text[at:end].split()
            at = end
        yield text[at:].split()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        made: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[list[bytes], list[bytes]]] = []
        held = 0

        def emit():
            self._learn({c for _, chunks in waiting for c in chunks if len(c) <= self.window})
            for out, chunks in waiting:
                if len(chunks) == 1 and len(chunks[0]) > self.window:
                    out.extend(self._long_chunk(chunks[0].decode()))
                else:
                    out.append(b"".join(map(self.cache.__getitem__, chunks)))
            waiting.clear()

        for out, text in zip(made, texts):
            for chunks in self.windows(text.encode()):
                waiting.append((out, chunks))
                held += len(chunks)
                if held > self.window:  # short texts share one call of the library
                    emit()
                    held = 0
        emit()
        return [np.frombuffer(b"".join(out), np.int32) for out in made]


class StreamDecoder:
    """Turn ids into text, a few at a time, as the library's ``decode`` does with all at once.

    The state is the unfinished character at the end of the bytes seen so far and whether a
    separator is due.  Tokenizers without a decoder put a space between the names of their
    tokens; those with a byte-level one join the bytes that the names stand for.
    """

    def __init__(self, spec: str):
        parts = json.loads(spec)
        kind = (parts["decoder"] or {"type": None})["type"]
        if kind not in (None, "ByteLevel"):
            raise ValueError(f"cannot decode a tokenizer with a decoder of type {kind}")
        names = {i: t for t, i in parts["model"]["vocab"].items()}
        names.update({t["id"]: t["content"] for t in parts["added_tokens"]})
        as_bytes = _byte_names() if kind else {}
        self.bytes = {i: bytes(as_bytes[c] for c in t) if kind and all(c in as_bytes for c in t)
                      else t.encode() for i, t in names.items()}
        self.separator = b"" if kind else b" "
        self.reset()

    def reset(self) -> None:
        self.state = codecs.getincrementaldecoder("utf-8")("replace")
        self.started = False

    def feed(self, ids: list[int]) -> str:
        """The text that these ids complete."""
        data = self.separator.join([self.bytes[i] for i in ids if i in self.bytes])
        if data and self.started:
            data = self.separator + data
        self.started |= bool(data)
        return self.state.decode(data)

    def finish(self) -> str:
        """What an unfinished last character stands for; the decoder can then be used again."""
        rest = self.state.decode(b"", final=True)
        self.reset()
        return rest

    def decode(self, ids: np.ndarray) -> str:
        parts = [self.feed(ids[at:at + WINDOW].tolist()) for at in range(0, len(ids), WINDOW)]
        return "".join(parts) + self.finish()


def _byte_names() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


@lru_cache(maxsize=2)
def load_stream(spec: str, lookahead: int) -> tuple[StreamEncoder, StreamDecoder]:
    return StreamEncoder(spec, lookahead), StreamDecoder(spec)


def encode_stream(docs: DataFrame, tokenizer_path: str | None = None, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``key, ids, decoded`` for every whole text; a null text counts as empty and has no ids.

    ``decoded`` is the text that the ids give back.
    """
    spark = docs.sparkSession
    spec = read_file(tokenizer_path or default_tokenizer()).decode()
    model = json.loads(spec)["model"]
    lookahead = sufficient_lookahead([tuple(m) for m in model["merges"]], model["end_of_word_suffix"] or "")
    shared = spark.sparkContext.broadcast((spec, lookahead))
    ship_package(spark)

    def encode(batches):
        encoder, decoder = load_stream(*shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 250):
                part = batch.slice(at, 250)
                ids = encoder.encode([t or "" for t in part.column(1).to_pylist()])
                offsets = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids))),
                     pa.array([decoder.decode(i) for i in ids], pa.string())],
                    names=[key, "ids", "decoded"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(encode, f"`{key}` {kind}, ids array<int>, decoded string")
