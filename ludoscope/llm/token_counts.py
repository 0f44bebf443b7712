"""Token counts of the parts of a document.

Encoding each part on its own gives other tokens than the document has when it
is trained on as a whole.  So the whole text is encoded once, every token is
laid on its span of the text, and the spans are joined to those of the parts.  A
token that crosses a boundary counts for the part that holds most of its bytes,
the earlier one if equal; the counts of all parts add up to the document's.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from ludoscope.llm.files import read_file
from ludoscope.session import ship_package

#: How byte-level BPE vocabularies split text before merging.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: White space of at least so many characters is encoded apart, as the pattern's search for its end fails there.
_RUN = 100_000
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % _RUN)


def default_ranks() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def load_encoding(ranks: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding, np.ndarray]:
    """An encoder, one that takes its text as a single piece, and the length in bytes of each token."""
    merges = {base64.b64decode(token): int(rank)
              for token, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(merges.values()) + 1, np.int64)
    for token, rank in merges.items():
        lengths[rank] = len(token)
    split, whole = (tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=merges, special_tokens={})
                    for name, pattern in (("split", PATTERN), ("whole", r"(?s).+")))
    return split, whole, lengths


def encode_text(split: tiktoken.Encoding, whole: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text.

    The pattern makes white space one piece, but leaves its last character to the word
    that follows; that is done here where white space is very long.
    """
    ids, at = [], 0
    for space in _LONG_SPACE.finditer(text) if len(text) >= _RUN else ():
        end = space.end() - (space.end() < len(text))
        ids += split.encode_ordinary(text[at:space.start()]) + whole.encode_ordinary(text[space.start():end])
        at = end
    return ids + split.encode_ordinary(text[at:])


def attribute_tokens(lengths: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Tokens in each part, from token lengths and the end of each part, in bytes."""
    token_ends = np.cumsum(lengths)
    token_starts = token_ends - lengths
    first = np.searchsorted(ends, token_starts, "right")
    last = np.searchsorted(ends, token_ends - 1, "right")
    for t in np.flatnonzero(first != last):
        edges = np.clip(np.concatenate(([token_starts[t]], ends[first[t]:last[t] + 1])),
                        token_starts[t], token_ends[t])
        first[t] += int(np.argmax(np.diff(edges)))
    return np.bincount(first, minlength=len(ends))


def split_lines(text: str) -> list[str]:
    """The lines of a text with their newlines; one empty line if there is no text."""
    parts = text.split("\n")
    lines = [p + "\n" for p in parts[:-1]]
    return lines + [parts[-1]] if parts[-1] or not lines else lines


def count_line_tokens(docs: DataFrame, ranks_path: str | None = None, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``key, line, start, end, n_tokens`` for every line of every whole text.

    Lines end after their newline; ``start`` and ``end`` are code points.  A null
    or empty text has one line without tokens.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(read_file(ranks_path or default_ranks()))

    def count(batches):
        split, whole, lengths = load_encoding(ranks.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows, lines, starts, ends, counts = [], [], [], [], []
                for row, value in enumerate(part.column(1).to_pylist()):
                    pieces = split_lines(value or "")
                    byte_ends = np.cumsum([len(p.encode()) for p in pieces])
                    char_ends = np.cumsum([len(p) for p in pieces])
                    ids = np.array(encode_text(split, whole, value or ""), np.int64)
                    rows.append(np.full(len(pieces), row))
                    lines.append(np.arange(len(pieces)))
                    starts.append(np.concatenate(([0], char_ends[:-1])))
                    ends.append(char_ends)
                    counts.append(attribute_tokens(lengths[ids], byte_ends))
                flat = [np.concatenate(x).astype(np.int64) for x in (rows, lines, starts, ends, counts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(flat[0])), *map(pa.array, flat[1:])],
                    names=[key, "line", "start", "end", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        count, f"`{key}` {kind}, line long, start long, end long, n_tokens long")
