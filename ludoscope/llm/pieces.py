"""SentencePiece encoding that knows which bytes of the text each piece stands for.

The tokenizer first normalises a text: by the longest entry of its compiled
character map that starts at each place, by marking spaces and by an added
first space.  Doing that step here keeps, for every normalised byte, the byte
of the text it came from, so each piece can be projected back.  The library
then encodes the normalised text, one run of non-space characters at a time
when no piece of the vocabulary reaches over a space, so repeated words are
encoded once.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from ludoscope.llm.files import read_file
from ludoscope.session import ship_package

SPACE = "▁"
#: Distinct chunks that a worker remembers.
_CACHED = 800_000


def default_model() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a serialized protocol-buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, number()
        else:
            size = {1: 8, 5: 4}[kind] if kind != 2 else number()
            yield tag >> 3, message[at:at + size]
            at += size


class CharacterMap:
    """The compiled character map: a double-array trie and its replacement strings."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = struct.unpack_from(f"<{size // 4}I", blob, 4) if blob else ()
        self.replacements = blob[4 + size:]

    def longest(self, data: bytes, at: int) -> tuple[bytes, int] | None:
        """Replacement and length of the longest entry that ``data`` has at ``at``."""
        if not self.units:
            return None
        step = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)  # to the node's children
        node, found = step(self.units[0]), None
        for end in range(at, len(data)):
            node ^= data[end]
            unit = self.units[node]
            if unit & 0x800000FF != data[end]:
                break
            node ^= step(unit)
            if unit >> 8 & 1:  # an entry ends here
                start = self.units[node] & 0x7FFFFFFF
                found = self.replacements[start:self.replacements.index(b"\0", start)], end + 1 - at
        return found


class PieceEncoder:
    """Encode texts to piece ids with the byte span of each piece, and decode ids."""

    def __init__(self, model: bytes):
        spec, keep = {3: 1, 4: 1, 5: 1, 2: b""}, []
        suffix = False
        for field, value in read_fields(model):
            if field == 3:
                spec.update(read_fields(value))
            elif field == 2:
                suffix |= dict(read_fields(value)).get(24, 0) == 1
            elif field == 1:
                piece = dict(read_fields(value))
                if piece.get(3) == 4:  # user-defined pieces are never normalised
                    keep.append(piece[1])
        if suffix:
            raise ValueError("models that mark spaces after words are not supported")
        self.map, self.first_space, self.squeeze, self.mark = (
            CharacterMap(spec[2]), bool(spec[3]), bool(spec[4]),
            SPACE.encode() if spec[5] else b" ")
        self.keep = sorted(keep, key=len, reverse=True) if spec[2] else []
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        # Later fields win: the same model with an empty map and no changes to spaces.
        plain = b"\x12\x00\x18\x00\x20\x00"
        self.plain = sentencepiece.SentencePieceProcessor(
            model_proto=model + b"\x1a" + bytes([len(plain)]) + plain)
        names = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.unknown, self.end = self.library.unk_id(), self.library.eos_id()
        self.lengths = np.array([1 if self.library.is_byte(i) else len(p.encode())
                                 for i, p in enumerate(names)], np.int32)
        # Chunks: spaces with the word after them, if no piece reaches from a word over a space.
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in names)
        self.chunks = re.compile("(?s).+" if crossing else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.cache: dict[str, bytes] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the byte in ``text``."""
        data = text.encode()
        if not self.map.units and not self.squeeze:
            if not data:
                return "", np.zeros(1, np.int64)
            width = len(self.mark)
            spaces = np.frombuffer(data, np.uint8) == 32
            source = np.repeat(np.arange(len(data)), np.where(spaces, width, 1))
            first = np.zeros(width * self.first_space, np.int64)
            marked = text.replace(" ", self.mark.decode())
            return (self.mark.decode() * self.first_space + marked,
                    np.concatenate((first, source, [len(data)])))
        parts: list[tuple[bytes, int]] = []
        at, after_space = 0, self.squeeze
        while at < len(data):
            kept = next((k for k in self.keep if data.startswith(k, at)), None)
            found = (kept, len(kept)) if kept else self.map.longest(data, at)
            if found is None:
                size = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
                found = data[at:at + size], size
            new, size = found
            if after_space:
                new = new.lstrip(b" ")
            if new:
                parts.append((new, at))
                after_space = self.squeeze and new.endswith(b" ")
            at += size
        end = len(data)
        while self.squeeze and parts and parts[-1][0].endswith(b" "):
            new, end = parts.pop()
            if new.rstrip(b" "):
                parts.append((new.rstrip(b" "), end))
        if not parts:
            return "", np.array([end])
        if self.first_space:
            parts.insert(0, (b" ", parts[0][1]))
        marked = [(new.replace(b" ", self.mark), start) for new, start in parts]
        source = np.repeat([start for _, start in marked], [len(new) for new, _ in marked])
        return b"".join(new for new, _ in marked).decode(), np.append(source, end)

    def _learn(self, chunks: set[str]) -> None:
        """Encode those of the chunks that are not in the cache, all in one call."""
        if len(self.cache) > _CACHED:
            self.cache.clear()
        new = list(chunks - self.cache.keys())
        for chunk, ids in zip(new, self.plain.encode(new, num_threads=1)):
            self.cache[chunk] = array("i", ids).tobytes()

    def _lengths(self, ids: np.ndarray, normal: str) -> np.ndarray:
        lengths = self.lengths[ids]
        if (ids == self.unknown).any():  # an unknown piece covers any number of characters
            names = [n for c in self.chunks.findall(normal)
                     for n in self.plain.encode(c, out_type=str)]
            lengths = np.where(ids == self.unknown, [len(n.encode()) for n in names], lengths)
        return lengths

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each text its ids with an end id, and the first and last byte (exclusive) of each."""
        normal = [self.normalise(t) for t in texts]
        chunks = [self.chunks.findall(n) for n, _ in normal]
        self._learn(set().union(*chunks))
        made = []
        for (text, source), own in zip(normal, chunks):
            ids = np.frombuffer(b"".join(map(self.cache.__getitem__, own)), np.int32)
            edges = source[np.concatenate(([0], np.cumsum(self._lengths(ids, text))))]
            made.append((np.append(ids, np.int32(self.end)),
                         np.append(edges[:-1], source[-1]), np.append(edges[1:], source[-1])))
        return made

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


@lru_cache(maxsize=2)
def load_encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_documents(docs: DataFrame, model_path: str | None = None, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``key, ids, starts, ends, decoded`` for every whole text.

    ``ids`` ends with the end id; ``starts`` and ``ends`` are byte offsets in the
    text; ``decoded`` is the text that the ids give back.  A null text counts as
    empty and has the end id only.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_file(model_path or default_model()))
    ship_package(docs.sparkSession)

    def encode(batches):
        encoder = load_encoder(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 250):
                part = batch.slice(at, 250)
                made = encoder.encode([t or "" for t in part.column(1).to_pylist()])
                offsets = pa.array(np.cumsum([0, *(len(m[0]) for m in made)]), pa.int32())
                lists = [pa.ListArray.from_arrays(
                    offsets, pa.array(np.concatenate([m[i] for m in made]).astype(np.int32)))
                    for i in range(3)]
                decoded = pa.array([encoder.decode(m[0]) for m in made], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *lists, decoded],
                    names=[key, "ids", "starts", "ends", "decoded"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        encode, f"`{key}` {kind}, ids array<int>, starts array<int>, ends array<int>, decoded string")
