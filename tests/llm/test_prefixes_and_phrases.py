"""Stream encoding, prefix trees and phrases, against the library and brute force.

All texts and chat turns here are made up for the tests.
"""

import hashlib
import json
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ludoscope.llm import phrases, prefix_trie, transducer


# ---------------------------------------------------------------- stream encoding

@pytest.fixture(scope="module")
def spec():
    with open(transducer.default_tokenizer(), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def lookahead(spec):
    return transducer.sufficient_lookahead([tuple(m) for m in json.loads(spec)["model"]["merges"]], "</w>")


def odd_texts():
    rng = random.Random(1)
    yield from ["", " \n", "it's <|endoftext|> we'll!!'s", "İW̊ ΑΣ a　b\x1cc\x85d \x00e", "a" * 9000,
                "日本語" * 3000, "'" * 5000 + "s", "!" * 4000 + "'ll", "é" * 7000, "x<|endoftext|>" * 400, " " * 9000 + "a"]
    for letters in ("ab", "the", "instraeo", "aé日!1'", "etaoin'sl", " ab"):
        for size in (1999, 2001, 12_000):
            yield "".join(rng.choice(letters) for _ in range(size))


def test_small_windows_give_the_ids_of_the_library(spec, lookahead):
    library, texts = Tokenizer.from_str(spec), list(odd_texts())
    encoder, decoder = transducer.StreamEncoder(spec, lookahead, window=2000), transducer.StreamDecoder(spec)
    for text, ids in zip(texts, encoder.encode(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want, text[:30]
        assert decoder.decode(ids) == library.decode(want, skip_special_tokens=False)
        parts = [decoder.feed([i]) for i in want[:50]]  # one id at a time
        assert "".join(parts) + decoder.finish() == library.decode(want[:50], skip_special_tokens=False)


def test_lookahead_of_small_merge_lists_suffices():
    def encode(text, ranks):
        parts = list(text)
        while pairs := [(ranks[p], i) for i, p in enumerate(zip(parts, parts[1:])) if p in ranks]:
            _, i = min(pairs)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    rng = random.Random(4)
    for _ in range(40):
        made, merges = ["a", "b", "c"], []
        while len(merges) < 12:
            pair = rng.choice(made), rng.choice(made)
            if pair not in merges and len(pair[0] + pair[1]) < 7:
                merges.append(pair)
                made.append(pair[0] + pair[1])
        ranks = {pair: rank for rank, pair in enumerate(merges)}
        reach = transducer.sufficient_lookahead(merges)
        for _ in range(20):
            text = "".join(rng.choice("abc") for _ in range(3 * reach + 20))
            whole, end = encode(text, ranks), 0
            for n, token in enumerate(encode(text[:2 * reach + 15], ranks)):
                end += len(token)
                if end + reach > 2 * reach + 15:
                    break
                assert whole[n] == token


def test_merges_out_of_order_are_refused():
    with pytest.raises(ValueError, match="before one that makes its parts"):
        transducer.sufficient_lookahead([("ab", "c"), ("a", "b")])


def test_byte_level_decoder_joins_split_characters():
    spec = {"decoder": {"type": "ByteLevel"}, "added_tokens": [], "model": {"vocab": {"Ã": 0, "©": 1, "a": 2}}}
    decoder = transducer.StreamDecoder(json.dumps(spec))
    assert [decoder.feed([0]), decoder.feed([1, 2]), decoder.feed([0]), decoder.finish()] == ["", "éa", "", "�"]


def test_documents_are_encoded_whole(spark, spec):
    library = Tokenizer.from_str(spec)
    rows = [(1, "Some words, some more", "x"), (1, None, "y"), (None, "", "z"), (2, "long " * 40_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = [(r.doc_id, list(r.ids)) for r in transducer.encode_stream(docs).collect()]
    want = [(i, library.encode(t or "", add_special_tokens=False).ids) for i, t, _ in rows]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert transducer.encode_stream(docs.limit(0)).count() == 0


# ---------------------------------------------------------------- prefix trees

def grow_tree(conversations):
    """Expected nodes by smallest member and depth, from turns by conversation."""
    members, children, ends = defaultdict(set), defaultdict(set), defaultdict(list)
    for conv in sorted(conversations):
        turns = tuple(conversations[conv])
        for d in range(len(turns) + 1):
            members[turns[:d]].add(conv)
            if d:
                children[turns[:d - 1]].add(turns[:d])
        ends[turns].append(conv)
    leaves, saved = Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].split())
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return {(min(m), len(n)): (min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
                               hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest())
            for n, m in members.items()}


def tree_of(spark, conversations, **settings):
    rows = [(c, n, role, text, "x") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    convs = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes, ends = prefix_trie.build_trie(turns.repartition(5), convs, **settings)
    digests = {tuple(r.node): r.ends_sha256 for r in prefix_trie.digest_members(ends).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    rows = nodes.collect()
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens,
                                    digests.get(tuple(r.node), nothing)) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("height", [2, 8])
def test_tree_of_long_and_equal_conversations(spark, height):
    rng = random.Random(2)
    turn = lambda: (rng.choice(["user", "bot"]), " ".join(["word"] * rng.randrange(4)))
    chats = {n: [turn() for _ in range(rng.randrange(6))] for n in range(60)}
    chats |= {100 + n: [("user", "hello there")] for n in range(30)}
    chats[500] = [turn() for _ in range(37)]
    chats[501] = chats[500][:20] + [("bot", "another end")]
    assert tree_of(spark, chats, height=height) == grow_tree(chats)


def test_missing_values_ties_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame([(1, 2, "b", "x"), (1, None, None, None), (1, 2, "a", "y"), (None, 1, "a", "z"),
                                   (2, 5, "", ""), (2, 7, "a", "y"), (2, 7, "b", "x")], schema)
    rows = {r.depth: r for r in prefix_trie.report_trie(turns).collect()}
    assert sorted(rows) == [0, 1, 2, 3] and all(r.n_convs == 2 for r in rows.values())
    assert prefix_trie.report_trie(turns.limit(0)).count() == 0


# ---------------------------------------------------------------- phrases

def rank_by_counting(rows, top=2000):
    counts, sizes, found = defaultdict(Counter), Counter(), {}
    for lang, text in rows:
        lang = lang or "und"
        sizes[lang] += 0
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, seen in counts.items():
        often = {p: a for p, a in seen.items() if len(p) > 1 and a >= 10}
        inner = {part for p, a in often.items() if len(p) == 3 for part in (p[:2], p[1:]) if 2 * a >= seen[part]}
        rows = []
        for p, a in often.items():
            if p not in inner:
                score, k = min((10**6 * a * a // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1):
            found[lang, rank] = p.decode(), -a, left, right, sizes[lang], -score
    return found


def test_phrases_match_counting(spark):
    rng = random.Random(6)
    words = ["New", "york", "city", "the", "É", "é", "a\x1fb", "of", "x" * 300]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", "\t ", ". ", "\n"]) for _ in range(n))
    rows = [(rng.choice(["en", "fr", None]), text(rng.randrange(60))) for _ in range(120)]
    rows += [("en", text(30_000)), ("en", None), ("de", ""), ("de", "one two")] + [("en", "new york city hall")] * 40
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    found = {(r["lang"], r["rank"]): tuple(r)[2:] for r in phrases.find_phrases(docs).collect()}
    assert found == rank_by_counting(rows)
    assert phrases.find_phrases(docs.limit(0)).count() == 0


def test_filters_keep_counts_through_several_exchanges(spark):
    rng = np.random.default_rng(1)
    tokens = rng.integers(0, 9, 60_000).astype(np.int32)
    tokens[tokens == 1] = 0  # breaks
    blocks = [(part.tobytes(), [(n, n) for n in range(2, 9)]) for part in np.split(tokens, 6)]
    frame = spark.createDataFrame(blocks, "tokens binary, ids array<struct<local:int,id:long>>")
    want = Counter()
    for part in np.split(tokens, 6):
        part = part.tolist()
        for a, b, c in zip(part, part[1:], [*part[2:], 0]):
            want.update([(a, b, 0)] if a and b else [])
            want.update([(a, b, c)] if a and b and c else [])
    for size, fan_out in ((3_000_000, 10), (2_000, 2)):
        rows = phrases.count_phrases(frame, 7, len(tokens), 1, size=size, fan_out=fan_out).collect()
        assert {tuple(r)[:3]: r.n for r in rows} == {tuple(map(int, k)): n for k, n in want.items()}
        assert len(rows) == len(want)


@pytest.mark.parametrize("bits", [1, 17, 21, 32])
def test_phrase_codes_are_reversible(bits):
    words = np.random.default_rng(bits).integers(0, 1 << bits, (3, 1000)).astype(np.uint64)
    code = phrases.PhraseCode(bits)
    assert all((a == b).all() for a, b in zip(code.restore(*code.mix(*words)), words))
