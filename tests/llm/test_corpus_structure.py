"""Similarity join, conversation trie, token alignment and source mix against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Names that the operators use for columns of their own.
CLASHING = ["id", "node", "n", "shingle", "component", "group", "depth", "d1", "words", "last", "first", "pairs", "times", "row", "pair"]


def with_clashing_names(df):
    return df.select("*", *[F.lit("x").alias(name) for name in CLASHING if name not in df.columns])


def similar_groups(rows, k=5, percent=80):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    words = {i: WORD.findall(lower(t)) for i, t in rows}
    sets = {i: {tuple(w[j : j + k]) for j in range(max(len(w) - k + 1, 1))} if w else set() for i, w in words.items()}
    group = {i: i for i in sets}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_similarity_join_matches_all_pairs(spark):
    from candela.llm.jaccard_join import jaccard_groups

    # Made-up texts: families of edited copies, a passage that all share, odd ones and a very long one.
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = draw.choices(vocabulary, k=30)
    texts = [None, "", " \n", "one", "ONE", "two words", "two  words", "a b c d e", "A b c d E"]
    for _ in range(8):
        base = draw.choices(vocabulary, k=draw.randrange(20, 120))
        for edits in (0, 0, 1, 1, 2, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(" ".join(copy + passage * draw.randrange(2)))
    texts.append(" ".join(draw.choices(vocabulary, k=50_000)))
    rows = list(enumerate(texts))
    docs = with_clashing_names(spark.createDataFrame(rows, "doc_id bigint, text string"))
    want = similar_groups(rows)
    assert {r[0]: (r[1], r[2]) for r in jaccard_groups(docs).collect()} == want
    assert sum(group != i for i, (_, group) in want.items()) > 20
    more = docs.unionByName(docs).unionByName(docs.where("doc_id = 9").withColumn("doc_id", F.lit(None).cast("bigint")))
    got = jaccard_groups(more).collect()
    assert len(got) == 2 * len(rows) + 1 and {(r[0], r[2]) for r in got} == {(i, g) for i, (_, g) in want.items()} | {(None, None)}
    assert jaccard_groups(docs.limit(0)).count() == 0


def trie(conversations):
    members, children, saved, leaves = defaultdict(list), defaultdict(list), {}, {}
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(WORD.findall(node[-1][1])) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    ends = lambda node, m: hashlib.sha256(",".join(str(c) for c in m if len(conversations[c]) == len(node)).encode()).hexdigest()
    return {(m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children[n]), leaves[n], saved[n], ends(n, m)) for n, m in members.items()}


def test_conversation_trie_matches_plain_python(spark, monkeypatch):
    from candela.llm import conversation_trie

    # Made-up chat turns from a few words, so that openings repeat; one conversation is very long and one text too.
    draw = random.Random(9)
    turns = {c: [(draw.choice(["user", "assistant"]), draw.choice(["hi", "go on", "", "a b  c"])) for _ in range(draw.randrange(1, 7))] for c in range(0, 60000, 300)}
    turns[7] = turns[11] = [("user", "hi")] * 300
    turns[12] = [("user", "word " * 100_000)]
    rows = [(c, i if i else None, role or None, text or None) for c, own in turns.items() for i, (role, text) in enumerate(own)]
    table = with_clashing_names(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    empty = spark.createDataFrame([(5,), (6,), (7,)], "conv_id bigint")
    want = trie(turns | {5: [], 6: []})
    for width in (conversation_trie.LEAST_WIDTH, 1 << 25):
        monkeypatch.setattr(conversation_trie, "MOST_WIDTH", width)
        got = conversation_trie.prefix_trie(table, empty).collect()
        assert len(got) == len(want) and set(map(tuple, got)) == want
    # Screening must not change a result, even where it proves nothing.
    monkeypatch.setattr(conversation_trie, "_repeated_buckets", lambda prefixes, width: np.full((2, width // 8), 255, dtype=np.uint8))
    assert set(map(tuple, conversation_trie.prefix_trie(table, empty).collect())) == want
    assert conversation_trie.prefix_trie(table.limit(0)).count() == 0


def test_token_alignment_matches_plain_python(spark):
    import sentencepiece
    from candela.llm.token_alignment import align_tokens, byte_level_side, piece_side

    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        tokenizer, model = a.read(), b.read()
    texts = ["Hello wörld, hello!", None, "", "double  blank", "<|endoftext|> is text here", "日本 \U0001f600\n\nnew line", "▁ looks like a blank", "hello " * 30_000]
    docs = with_clashing_names(spark.createDataFrame([*enumerate(texts), (0, texts[0]), (None, "hello")], "doc_id bigint, text string"))
    sides, found, total = (byte_level_side(tokenizer), piece_side(model)), [], Counter()
    for i, text in [*enumerate(texts), (0, texts[0]), (None, "hello")]:
        ids = [side.encode([text or ""])[0].tolist() for side in sides]
        spelled = [[side.spelled[t] for t in own] for side, own in zip(sides, ids)]
        if not text or any(b"".join(s) != b" " + text.encode() for s in spelled):
            found.append((i, 0, 0, 0, Counter(), ""))
            continue
        ends = [list(accumulate(map(len, s))) for s in spelled]
        owner = [[t for t, s in enumerate(own) for _ in s] for own in spelled]
        links = Counter((ids[0][x], ids[1][y]) for x, y in set(zip(*owner)))
        cuts, parts, at = sorted(set(ends[0]) & set(ends[1])), [], [0, 0]
        for cut in cuts:
            stop = [ends[0].index(cut, at[0]) + 1, ends[1].index(cut, at[1]) + 1]
            parts.append("|".join(",".join(map(str, own[a:b])) for own, a, b in zip(ids, at, stop)))
            at = stop
        found.append((i, len(ids[0]), len(ids[1]), len(parts), links, hashlib.sha256(";".join(parts).encode()).hexdigest()))
        total.update(links)
    most = {}
    for (_, y), count in total.items():
        most[y] = max(most.get(y, 0), count)
    want = [(i, a, b, g, sum(k.values()), sum(n for (x, y), n in k.items() if total[x, y] == most[y]), sum(n * total[p] for p, n in k.items()), h) for i, a, b, g, k, h in found]
    got = [tuple(r) for r in align_tokens(docs, tokenizer, model).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert align_tokens(docs.limit(0), tokenizer, model).count() == 0
    assert sentencepiece.SentencePieceProcessor(model_proto=model).encode("hello") == sides[1].encode(["hello"])[0].tolist()


def test_special_strings_get_the_tokenizers_own_ids():
    from candela.llm.token_files import PieceEncoder
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as source:
        encoder = PieceEncoder(source.read())
    for text in ("a <|endoftext|> b", "<|endoftext|>", "plain text"):
        assert list(memoryview(encoder.encode(text)).cast("H")) == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_every_source_comes_near_its_target(spark, sf001):
    from candela.llm.mixing import document_mix

    taken, size, target, source = Counter(), Counter(), {}, {r[0]: r[1] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "source").collect()}
    for row in document_mix(spark, sf001).collect():
        assert row.taken <= 3 * row.size
        taken[source[row.doc_id]] += row.taken
        size[source[row.doc_id]] += row.size
        target[source[row.doc_id]] = row.target
    # Targets by the rule: weights 5, 2, 1 in name order, none above three times its source.
    names = sorted(size, key=lambda s: (s is None, s or ""))
    weight, full = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, set()
    while True:
        level = (sum(size.values()) - sum(3 * size[s] for s in full)) / sum(weight[s] for s in names if s not in full)
        more = {s for s in names if s not in full and level * weight[s] > 3 * size[s]}
        if not more:
            break
        full |= more
    for s in names:
        assert abs(target[s] - (3 * size[s] if s in full else level * weight[s])) < 1e-6 * target[s]
        assert abs(taken[s] - target[s]) < 0.05 * target[s], s
