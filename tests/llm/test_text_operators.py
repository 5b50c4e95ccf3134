"""The text operators against brute-force versions and round trips, on small made-up rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, component_id string"


def shingle_set(text, k):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + k]) for i in range(max(len(words) - k + 1, 1))} if words else set()


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies with edits, odd and empty ones, and one very long text."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [draw.choices(words, k=60) for _ in range(6)]
    texts = [None, "", "  \n\t ", "one", "One", "two words", "a  b \n c"]
    for b in base:
        for edits in (0, 0, 1, 2, 4, 8):
            copy = list(b)
            for _ in range(edits):
                copy[draw.randrange(60)] = draw.choice(words)
            texts.append(" ".join(copy))
    texts.append(" ".join(draw.choices(words, k=30_000)) + " " + " ".join(base[0][:30]))
    return [(i, t, draw.choice(["en", "de", None]), draw.choice(["s1", "s2", None]), "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates_match_all_pairs(spark, docs, rows):
    from candela.llm.near_duplicates import drop_near_duplicates, near_duplicates

    sets = {i: shingle_set(t, 3) for i, t, *_ in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r[0]: (r[1], r[2], r[3]) for r in near_duplicates(docs, words_per_shingle=3, percent=85).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    repeated = docs.unionByName(docs)
    left = drop_near_duplicates(repeated, words_per_shingle=3, percent=85)
    assert left.columns == docs.columns
    assert sorted(r[0] for r in left.collect()) == sorted(i for i in group if group[i] == i)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_contained_items_match_all_pairs(spark, docs, rows):
    from candela.llm.decontamination import benchmark_matches, drop_contaminated

    items = [(1, " ".join((rows[7][1]).split()[:30])), (2, None), (3, "one"), (4, "not in any text at all"), (None, rows[13][1])]
    want = {(i, j) for i, t, *_ in rows for j, q in items for own in [shingle_set(q, 5)] if own and 100 * len(own & shingle_set(t, 5)) >= 80 * len(own)}
    table = spark.createDataFrame(items, "item_id bigint, text string")
    assert {(r[0], r[1]) for r in benchmark_matches(docs, table).collect()} == want
    assert {r[0] for r in drop_contaminated(docs, table).collect()} == {r[0] for r in rows} - {i for i, _ in want}


def test_short_benchmark_items_are_found_inside_long_documents(spark):
    from candela.llm.decontamination import benchmark_matches, drop_contaminated

    filler = " ".join(f"w{i}" for i in range(3000))
    texts = [f"{filler} red Green blue sky {filler} lone", "red green blue", "green red blue sky", "", None, f"{filler} red green", "lone lone"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    items = spark.createDataFrame([(1, "red green blue sky"), (2, "Red green"), (3, "lone"), (4, "sky blue"), (5, " ")], "item_id bigint, text string")
    got = sorted(map(tuple, benchmark_matches(docs, items).collect()))
    assert got == [(0, 1, 1, 1), (0, 2, 1, 1), (0, 3, 1, 1), (1, 2, 1, 1), (5, 2, 1, 1), (6, 3, 1, 1)]
    assert sorted(r[0] for r in drop_contaminated(docs, items).collect()) == [2, 3, 4]


def test_mix_meets_targets_and_repeats(spark):
    from candela.llm.mixing import mix_sources, sampled_copies
    from pyspark.sql import functions as F

    rows = [(i, ["a", "b", "c", None][i % 4 if i < 400 else 0], 10 + i % 50) for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id bigint, source string, n bigint")
    first = sampled_copies(table, F.col("n"), (5, 2, 1)).select("doc.*", "copies", "target", "source_size").toPandas()
    again = sampled_copies(table, F.col("n"), (5, 2, 1)).select("doc.*", "copies", "target", "source_size").toPandas()
    assert first.sort_values("doc_id").reset_index(drop=True).equals(again.sort_values("doc_id").reset_index(drop=True))
    by = first.assign(taken=first.n * first.copies).groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("n", "sum"))
    assert (abs(by.taken / by.target - 1) < 0.05).all() and (by.target <= 3 * by["size"] + 1e-6).all()
    assert by.target.sum() == pytest.approx(first.n.sum()) and first.copies.max() <= 3
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_quality_counts_match_plain_python(spark, docs, rows):
    from candela.llm.quality_rules import judge_quality

    def counts(text):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)

    more = [(900, "x y z a b c\nx y z a b c\n# $", "en", "s1", ""), (901, "a b c d e a b c d e a", None, None, "")]
    small = [r for r in rows if len(r[1] or "") < 1000] + more
    got = {r[0]: tuple(r)[1:6] for r in judge_quality(spark.createDataFrame(small, SCHEMA)).collect()}
    assert got == {r[0]: counts(r[1]) for r in small}


def test_token_files_round_trip(spark, docs, rows):
    import zlib

    from candela.llm.elias_fano import EliasFano
    from candela.llm.token_files import tokenized
    from tokenizers import Tokenizer

    for values in ([], [0], [5, 5, 900], list(range(0, 99999, 7))):
        coded = EliasFano.from_bytes(EliasFano.encode(np.array(values, dtype=np.int64)).to_bytes())[0]
        assert coded.values().tolist() == values and [coded.select(i) for i in range(0, len(values), 97)] == values[::97]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start, want = 0, []
    for i, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, tokenized(docs).collect())) == want


def test_archives_round_trip(spark, tmp_path):
    from candela.llm.warc import read_records, write_archives

    html = "<p>é</p>" * 40
    pages = [(3, "http://a/ b", html), (1, None, html), (2, "http://c", "short"), (4, "http://c", "short"), (5, "u", None), (None, "u", html)]
    index = write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), str(tmp_path / "w"))
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload and r.payload.decode()) for r in read_records(index, str(tmp_path / "w")).collect()}
    size = len(html.encode())
    assert got == {1: ("response", None, size, html), 3: ("revisit", 1, size, None), 2: ("response", None, 5, "short"), 4: ("response", None, 5, "short"), 5: ("response", None, 0, b""), None: ("response", None, size, html)}


def test_surrogates_keep_distinctness_and_references(spark):
    from candela.llm.surrogates import Surrogates, luhn, replace_entities

    # Invented people, addresses and numbers.
    text = "Maria Schmidt (maria.s@mail.example.com, 10.0.0.1) paid with 4111 1111 1111 1111. Maria Schmidt left."
    (out, n), keyed = Surrogates(b"k").cleaned(text), Surrogates(b"k")
    assert n == 5 and "Schmidt" not in out and out.count(" ".join(out.split()[:2])) == 2
    assert luhn(re.search(r"(\d{4} ){3}\d{4}", out)[0])
    assert sorted(keyed.permuted(i, 1000, "x") for i in range(1000)) == list(range(1000))
    got = replace_entities(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id bigint, text string"), b"k").collect()
    assert sorted(map(tuple, got)) == [(1, out, 5), (2, None, 0), (3, "", 0)]


def test_surrogates_find_names_by_form_and_context():
    """Invented people: names in no list, after titles, and surnames alone later on."""
    from candela.llm.surrogates import Surrogates

    text = "Yesterday Emily Clark met Dr. Nguyen in New York. Clark told Maria Rossi of the General Public License; Rossi and Nguyen left."
    out, n = Surrogates(b"k").cleaned(text)
    assert n == 6 and not re.search("Emily|Clark|Nguyen|Maria|Rossi", out)
    first, last, doctor, later, _, surname, again, doctor_again = re.fullmatch(
        r"Yesterday (\w+) (\w+) met Dr\. (\w+) in New York\. (\w+) told (\w+) (\w+) of the General Public License; (\w+) and (\w+) left\.", out
    ).groups()
    assert (later, again, doctor_again) == (last, surname, doctor) and len({first, last, doctor, surname}) == 4


def test_surrogate_names_are_names_of_the_same_kind():
    """Invented people, under many keys."""
    from candela.llm.surrogates import GIVEN_NAMES, Surrogates

    text = "We saw Emily Clark, Olga Petrova, Peter Li and Ma-Lin Wu with Ольга Петрова at jane@clark-family.example today."
    form = r"We saw (\w+) (\w+), (\w+) (\w+ova), (\w+) (\w+) and ([\w-]+) (\w+) with (\w+) (\w+ова) at \w+@\w+-\w+\.example today\."
    for key in range(200):
        out, n = Surrogates(b"%d" % key).cleaned(text)
        names = re.fullmatch(form, out).groups()
        assert n == 6 and len(set(names)) == 10 and "clark" not in out.lower()
        assert not {"Emily", "Olga", "Petrova", "Peter", "Li", "Wu", "Ольга", "Петрова"} & set(names)
        assert {names[0], names[2]} <= set(GIVEN_NAMES["latin", "f"]) and names[4] in GIVEN_NAMES["latin", "m"] and names[8] in GIVEN_NAMES["cyrillic", "f"]


def test_surrogates_keep_many_people_of_one_text_apart():
    """More invented people than there are listed names."""
    from candela.llm.surrogates import Surrogates

    letters = "bcdfghjklmnp"
    people = [f"Q{a}{b}ora Z{b}{a}ink" for a in letters for b in letters]
    out, n = Surrogates(b"k").cleaned(" met ".join(people))
    assert n == len(people) and len(set(out.split(" met "))) == len(people)


def test_surrogates_cover_local_phones_accounts_ids_and_ipv6():
    """Invented numbers; the account numbers are documentation examples."""
    from candela.llm.surrogates import Surrogates, iban_rest

    clean = Surrogates(b"k").cleaned
    for text in ("(743) 555-3824", "743-555-3824", "01 23 45 67 89", "030 12345678", "123-45-6789", "12345678Z", "QQ 12 34 56 C", "2001:db8::ff00:42:8329"):
        out, n = clean(f"see {text}, please")
        assert n == 1 and text not in out, text
    for text in ("DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"):
        out, n = clean(text)
        assert n == 1 and out != text and out[:2] == text[:2] and iban_rest(out) == 1
    assert clean("2001:db8::1")[0] == clean("2001:0db8:0:0:0:0:0:1")[0]
    assert clean("at 2020-01-02 10:22:33 std::vector")[1] == 0


def test_models_separate_held_out_texts(spark):
    """Invented texts: mild insults mark toxic ones, symbols mark poor ones."""
    from candela.llm import quality_model, toxicity

    draw = random.Random(2)
    text = lambda i: " ".join(draw.choices([f"word{j}" for j in range(80)], k=40) + ["silly nitwit"] * (i % 5 == 0)) + " ##$%" * (10 * (i % 3 == 0))
    docs = spark.createDataFrame([(i, text(i)) for i in range(900)] + [(-1, None), (-2, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0), int(i % 5 == 0)) for i in range(600)], "doc_id bigint, quality int, toxic int")
    graded = toxicity.grade_toxicity(docs, toxicity.learn(docs, labels)).where("doc_id >= 600").collect()
    assert sum(r.toxic == (r.doc_id % 5 == 0) for r in graded) >= 0.97 * len(graded)
    scored = quality_model.score_quality(docs, quality_model.learn(docs, labels)).where("doc_id >= 600").collect()
    assert sum(r.predicted == (r.doc_id % 3 != 0) for r in scored) >= 0.97 * len(scored)


def test_quality_limits_change_smoothly_with_a_source_s_size(spark):
    from candela.llm.quality_rules import ADAPTIVE, group_limits

    sizes = [("x", "small", 199, 4.0), ("x", "large", 2000, 8.0), ("y", "small", 200, 4.0), ("y", "large", 2000, 8.0)]
    rows = [(lang, source, *[middle + i % 10 / 10] * 3) for lang, source, n, middle in sizes for i in range(n)]
    limits = {r[:2]: r[2:] for r in map(tuple, group_limits(spark.createDataFrame(rows, ["lang", "source", *ADAPTIVE])).collect())}
    assert limits["x", "small"] == pytest.approx(limits["y", "small"], abs=0.05)
    assert limits["x", "small"][0] < limits["x", "large"][0]


def test_chat_escaping_is_reversible(spark):
    from candela.llm.chat import CONTROL_STRINGS, escape, unescape
    from pyspark.sql import functions as F

    draw = random.Random(3)
    texts = ["".join(draw.choices([*CONTROL_STRINGS, "\\", "<", "[", "|", "a", "\n"], k=6)) for _ in range(300)]
    out = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e")).select("t", "e", unescape(F.col("e")).alias("u"))
    assert all(r.t == r.u and not any(c in r.e for c in CONTROL_STRINGS) for r in out.collect())
