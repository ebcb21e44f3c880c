"""Token alignment, fill-in-the-middle examples and benchmark passages against brute force on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import subprocess
import sys
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from martkit.llm import alignment, fill_in_middle, positional_index

SCHEMA = "doc_id long, text string, print string"
FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD = [None, "", " ", "\n\n", "<|endoftext|> x <s>", "a  b\n  c\t d ", "piece▁mark", "naïve 日本語 🙂 x", "xy" * 9000, "word " * 3000, "<P>", "2024 don't", "　 　a"]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "same", None), (3, "same", None), (3, "same", None)], SCHEMA)


def _prose(r, n, words="the a of to cafe Über tea coffee beans roast 12 pot; cup, filter. MILK ähnlich".split()):
    return "".join(r.choice(words) + r.choice([" ", " ", " ", "\n", "  "]) for _ in range(n))


def _groups(a, b, texts):
    """Groups of the token ids ``a`` and ``b`` whose bytes are ``texts``, by comparing all ends."""
    ends = [[sum(map(len, side[: k + 1])) for k in range(len(side))] for side in texts]
    out, start = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        out.append(tuple([i for i, e in zip(ids, es) if start < e <= end] for ids, es in zip((a, b), ends)))
        start = end
    return out


@pytest.mark.parametrize("most_sent", [1 << 20, 0])
def test_alignment_matches_brute_force(spark, most_sent):
    r = random.Random(1)
    texts = [t for t in ODD if len(t or "") < 1000] + [_prose(r, 60) for _ in range(20)]
    docs = _docs(spark, texts)
    rows = [(x.doc_id, x.text) for x in docs.collect()]
    one, two = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    one.encode_special_tokens = True
    names = alignment._byte_level_entries(one.get_vocab(with_added_tokens=False))
    found = {}
    for text in {t for _, t in rows if t}:
        a, b = one.encode(" " + text, add_special_tokens=False).ids, two.encode(text)
        bytes_ = [names[i] for i in a], [alignment._piece_bytes(two.id_to_piece(i)) for i in b]
        if b"".join(bytes_[0]) == b"".join(bytes_[1]) == (" " + text).encode():
            found[text] = a, b, _groups(a, b, bytes_)
    links = {t: Counter((x, y) for xs, ys in g for x in xs for y in ys) for t, (_, _, g) in found.items()}
    held = Counter(pair for _, t in rows for pair in links.get(t, ()))
    best = {a: max(n for (x, _), n in held.items() if x == a) for a, _ in held}

    def want(text):
        if text not in found:
            return (0, 0, 0, 0, 0, 0, "")
        a, b, groups = found[text]
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        pairs = links[text].items()
        top = sum(n for p, n in pairs if held[p] == best[p[0]])
        return len(a), len(b), len(groups), sum(n for _, n in pairs), top, sum(n * held[p] for p, n in pairs), written

    got = alignment.align_tokens(docs, alignment.read_tokenizers(spark, *FILES), most_sent=most_sent).select("doc_id", "tokens.*")
    assert Counter(map(tuple, got.collect())) == Counter((i, *want(t)) for i, t in rows)
    assert "piece▁mark" not in found and "<|endoftext|> x <s>" in found
    assert alignment.align_tokens(docs.limit(0), alignment.read_tokenizers(spark, *FILES)).collect() == []


def test_alignment_needs_little_memory_for_many_different_words():
    # Made-up texts of words that occur once or twice, aligned in a process of their own.
    code = """
import random, resource, sys
import pyarrow as pa
from martkit.llm import alignment, arrays
peak = lambda: resource.getrusage(resource.RUSAGE_SELF).ru_maxrss >> 10
with open(sys.argv[1], encoding="utf-8") as a, open(sys.argv[2], "rb") as b:
    aligner = alignment.Aligner(a.read(), b.read())
r = random.Random(1)
texts = pa.array([" ".join(f"{r.randrange(1 << 20):x}" for _ in range(300)) for _ in range(2000)])
before = peak()
for first, end, _, _ in arrays.text_chunks(texts, alignment._RUN_BYTES):
    aligner.align(texts[first:end].to_pylist(), lambda groups: "")
print(peak() - before)
"""
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"} | {"PYTHONPATH": os.pathsep.join(sys.path)}
    grown = subprocess.run([sys.executable, "-c", code, *FILES], env=env, capture_output=True, text=True, check=True).stdout
    assert int(grown) < 400  # MB


def _example(doc_id, text):
    units = re.findall(fill_in_middle.UNIT, text or "")
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text or "", text or ""
    p, m, s = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    form = "spm" if h[3] % 100 < 80 else "psm"
    return len(units), form, len(p), len(m), f"<S>{s}<P>{p}<M>{m}" if form == "spm" else f"<P>{p}<S>{s}<M>{m}", text


def test_examples_match_their_rule_and_give_the_text_back(spark):
    r = random.Random(2)
    docs = _docs(spark, ODD * 4 + [_prose(r, r.randrange(200)) for _ in range(60)] + ["long text " * 30_000] * 6)
    rows = [(x.doc_id, x.text) for x in docs.collect()]
    made = fill_in_middle.fill_in_middle(docs).select("doc_id", "example.*").collect()
    want = [(i, *_example(i, t)) for i, t in rows]
    assert Counter(map(tuple, made)) == Counter(want)
    assert {w[2] for w in want} == {"plain", "spm", "psm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).collect() == []


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("most_sent", [1 << 20, 0])
def test_passages_match_brute_force(spark, most_sent):
    r = random.Random(3)
    items = [_prose(r, n) for n in (1, 4, 9, 10, 11, 25, 60)] + ["Unique words ÉCOLE école here", None, "", "...", "Unique words ÉCOLE école here"]
    texts = [_prose(r, 80) for _ in range(15)] + [f"{_prose(r, 9)} {t} {_prose(r, 9)}" for t in items if t] + [f"{items[5]} " * 40, items[6][:150], "unique WORDS école ÉCOLE here", *ODD]
    docs, bench = _docs(spark, texts), spark.createDataFrame([(i % 11, t) for i, t in enumerate(items)], "item_id long, text string")
    windows = {}
    for i, t in enumerate(items):
        w = _words(t)
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[k : k + n]), set()).add(str(i % 11))
    want = []
    for doc_id, text in [(x.doc_id, x.text) for x in docs.collect()]:
        w, hit, found = _words(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[k : k + n])):
                    hit.update(range(k, k + n))
                    found |= ids
        want.append((doc_id, len(w), len(hit), tuple(sorted(found))))
    got = positional_index.decontaminate(docs, bench, most_sent=most_sent).select("doc_id", "leaks.*").collect()
    assert Counter((x.doc_id, x.n_words, x.n_hit, tuple(x["items"])) for x in got) == Counter(want)
    assert all(set(x["items"]) <= set(x.near_items) for x in got)
    assert positional_index.decontaminate(docs.limit(0), bench).collect() == []
    assert positional_index.decontaminate(docs, bench.limit(0)).agg(F.sum("leaks.n_hit")).first()[0] == 0


def test_moved_words_are_a_proximity_match(spark):
    words = [f"w{k}" for k in range(12)]
    moved = [*words[:5], "new", "words", *words[5:]]
    far = [*words[:5], *["x"] * 40, *words[5:]]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate([words, moved, far, words[:6]])], "doc_id long, text string")
    bench = spark.createDataFrame([(5, " ".join(words))], "item_id long, text string")
    got = {x.doc_id: x for x in positional_index.decontaminate(docs, bench).select("doc_id", "leaks.*").collect()}
    assert [(got[k]["items"], got[k].near_items) for k in range(4)] == [(["5"], ["5"]), ([], ["5"]), ([], []), ([], [])]
