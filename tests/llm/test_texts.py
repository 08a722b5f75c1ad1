"""Operators on single texts, against brute-force versions on rows made up for the tests."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest

from payerlake.llm import (chat, decontamination, licenses, near_duplicates, neighbours, pieces, pseudonyms,
                           quality_rules, url_filters)

WORDS = [f"w{n}" for n in range(400)]
LONG = " ".join(WORDS)


def docs(spark, *texts):
    """Documents with ids from 0 and an extra column whose name operators use themselves."""
    return spark.createDataFrame([(n, text, "x") for n, text in enumerate(texts)], "doc_id long, text string, row string")


def test_licenses(spark):
    rows = docs(spark, None, "", "CC BY-NC, cc by. All Rights\nreserved", "x " * 5000 + "General Public License",
                "Released now under the MIT license", "cc", "cc by")
    found = {r["doc_id"]: r for r in licenses.license_summary(rows.union(rows.where("doc_id = 6"))).collect()}
    assert (found[0]["n_words"], found[0]["n_base"], found[0]["first_word"], found[0]["labels"]) == (0, 0, None, "")
    assert (found[2]["n_base"], found[2]["first_word"], found[2]["last_word"]) == (3, 0, 5)
    assert found[2]["base_labels"] == "cc-by,reserved"
    assert (found[3]["n_words"], found[3]["first_word"], found[3]["base_labels"]) == (5003, 5000, "gpl")
    assert found[5]["n_base"] == 0 and found[6]["n_base"] == 1
    assert licenses.license_summary(rows.union(rows)).count() == 14
    assert licenses.license_summary(rows.limit(0)).count() == 0


def test_chat_examples(spark):
    # Turns made up for the test; some hold the template's own marks.
    turns = [(1, 0, "user", "a </s> b"), (1, 1, "assistant", "[INST]"), (1, 2, "user", None), (1, 3, "assistant", "<\\/s>x"),
             (2, 0, "user", "no reply"), (3, 0, None, "[/INST]"), (3, 1, "assistant", ""), (3, 1, "assistant", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    examples = chat.chat_examples(table).orderBy("conv_id", "example").collect()
    assert [(r["conv_id"], r["example"], r["loss_chars"] > 0) for r in examples] == [
        (1, 2, True), (1, 4, True), (2, 1, False), (3, 2, False), (3, 3, False)]
    for row in chat.chat_digests(table).collect():
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == row["conv_id"]]
        loss = "".join(text for role, text in own if role == "assistant")
        assert row["n_turns"] == len(own) and row["loss_chars"] == len(loss)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()


def test_filter_cascade_is_exact(spark):
    corpus = spark.range(3000).selectExpr("concat('k', id) as key")
    listed = corpus.where("hash(key) % 10 = 0").union(spark.sql("select cast(null as string)"))
    cascade = url_filters.build_cascade(listed, corpus)
    wrong = corpus.where(cascade.holds(corpus["key"]) != (corpus["key"].isin([r[0] for r in listed.collect() if r[0]])))
    assert len(cascade.levels) > 1 and wrong.count() == 0


def test_url_verdicts(spark):
    urls = [None, "", "x.org/", "http://X.ORG", "http://x.org/a?b", "ftp://a.example.org/es/1#f", "http://com/de/",
            "http://notorg/", "http://www.example.org/en/12"]
    rows = url_filters.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows}
    assert got[0] == got[1] == got[2] == ("", "", None, "allow")
    assert got[3] == ("x.org", "", None, "allow") and got[4] == ("x.org", "/a", "org/", "allow")
    assert got[5][2:] == ("example.org/es/", "block") and got[6][2:] == ("com/de/", "block")
    assert got[7][2] is None and got[8][2:] == ("example.org/en/1", "block")


def test_quality_rules(spark):
    good = [" ".join(f"{w} of" for w in WORDS[n:n + 60]) + "." for n in range(30)]
    junk = [" ".join(f"{w * 2}$$$ ###" for w in WORDS[n:n + 60]) for n in range(6)]
    rows = {r["doc_id"]: r for r in quality_rules.quality_verdicts(docs(spark, None, "", "a b a b a b", *good, *junk)).collect()}
    assert rows[0]["n_words"] == 0 and rows[0]["base_failed"] and rows[2]["n_repeat_words"] == 6
    assert all(rows[3 + n]["kept"] for n in range(30)) and not any(rows[33 + n]["kept"] for n in range(6))
    assert quality_rules.quality_verdicts(docs(spark, "a").limit(0)).count() == 0
    assert quality_rules.keep_good(docs(spark, *good)).columns == ["doc_id", "text", "row"]


def test_near_duplicates(spark):
    edited = LONG.replace("w200 ", "other ")
    swapped = " ".join(WORDS[200:] + WORDS[:200])
    copies = [" ".join(w if n % 130 != at else "new" for n, w in enumerate(WORDS)) for at in range(1, 12)]
    rows = docs(spark, LONG, edited, swapped, None, "", "short text", "short text", "another one", *copies)
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(rows).collect()}
    assert found[1] == 0 and found[2] == 2 and found[4] == 3 and found[6] == 5 and found[7] == 7
    assert all(found[n] == 0 for n in range(8, 19))
    assert near_duplicates.drop_duplicates(rows).count() == 5


def test_short_near_duplicates_share_a_sketch():
    for start in range(300):
        for size in (9, 10):
            text = WORDS[start:start + size]
            found = near_duplicates.shingles(" ".join(text))
            for shorter in (text[1:], text[:-1]):
                less = near_duplicates.shingles(" ".join(shorter))
                assert near_duplicates.aligned_similarity(found, less) >= 0.8
                assert set(near_duplicates.sketches(found)) & set(near_duplicates.sketches(less))
    repeated = near_duplicates.sketches(near_duplicates.shingles("a " * 9))
    assert set(repeated) & set(near_duplicates.sketches(near_duplicates.shingles("a " * 8)))


def test_near_duplicates_among_many_similar_texts(spark, monkeypatch):
    # Each text is alike to 0.82 to one other, and to 0.78 to all the rest.
    random = np.random.default_rng(8)
    texts = []
    for pair in range(20):
        places = random.permutation(400)[:47]
        for own in (places[:26], places[21:]):
            words = [f"w{n}" for n in range(2000)]
            for place in own:
                words[place * 5 + 2] = f"new{pair}-{place}"
            texts.append(" ".join(words))
    found = [near_duplicates.shingles(text) for text in texts]
    expected = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if near_duplicates.aligned_similarity(found[a], found[b]):
                expected = [expected[a] if one == expected[b] else one for one in expected]
    assert len(set(expected)) > 10
    for block in (near_duplicates.BLOCK, 10_000):
        monkeypatch.setattr(near_duplicates, "BLOCK", block)
        rows = near_duplicates.duplicate_classes(docs(spark, *texts)).collect()
        classes = {r["doc_id"]: r["class_id"] for r in rows}
        assert all((classes[a] == classes[b]) == (expected[a] == expected[b]) for a in classes for b in classes)


def test_aligned_similarity_is_exact():
    random = np.random.default_rng(5)
    for _ in range(300):
        a = random.integers(0, 12, random.integers(1, 40))
        b = np.delete(a, random.integers(0, len(a), 3)) if random.random() < 0.8 else random.integers(0, 12, 30)
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        exact = table[-1, -1] / max(1, len(a) + len(b) - table[-1, -1])
        assert near_duplicates.aligned_similarity(a, b) == pytest.approx(exact if exact >= 0.8 - 1e-9 else 0)


def test_pseudonyms(spark):
    # Values made up for the test.
    text = ("Card 4111111111111111, born 1980-02-29 (not 2021-02-30), call +1 (555) 010-9999 or a.b9@mail.example.com "
            "from 10.0.0.1; 3 of 2024.")
    key = b"k" * 32
    changed, count = pseudonyms.pseudonymise_text(text, key)
    assert count == 6 and len(re.findall(r"\d{4}-\d\d-\d\d", changed)) == 2 and "3 of 2024." in changed
    assert not re.search("4111111111111111|1980-02-29|010-9999|a.b9@mail|10\\.0\\.0\\.1;", changed)
    assert pseudonyms._luhn(re.search(r"\d{16}", changed)[0])
    assert pseudonyms.pseudonymise_text(changed, key, back=True) == (text, 6)
    assert sorted(pseudonyms.permute(n, 1000, key) for n in range(1000)) == list(range(1000))
    out = pseudonyms.pseudonymise(docs(spark, None, "", text, text), key).orderBy("doc_id").collect()
    assert [r["text"] for r in out] == [None, "", changed, changed]


def test_pseudonyms_of_further_forms():
    # Values made up for the test.
    values = ["1980-02-29T10:00", "3/7/1980", "3/07/1980", "12/7/1980", "7.3.1980", "1980-3-17", "3782 822463 10005",
              "3782-822463-10005", "no.4111111111111111", "card-4111111111111111"]
    for value in values:
        for key in (b"a" * 32, b"b" * 32, b"c" * 32):
            changed, count = pseudonyms.pseudonymise_text(f"see {value}, please", key)
            assert count == 1 and value not in changed and len(changed) == len(value) + 12
            assert pseudonyms.pseudonymise_text(changed, key, back=True) == (f"see {value}, please", 1)
    assert pseudonyms.pseudonymise_text("1.4111111111111111", b"a" * 32)[1] == 0


def test_benchmark_leaks(spark):
    items = [(n, f"What is {' '.join(WORDS[n * 20:n * 20 + 15])}? It is {WORDS[n * 20 + 16]}.") for n in range(15)] + [(99, None)]
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = docs(spark, None, "", "clean text", LONG[:60], f"{'pad ' * 3000}{items[4][1].upper()} end", items[7][1] * 2)
    found = decontamination.find_leaks(rows, table).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(4, 4), (5, 7)]
    assert decontamination.drop_leaking(rows, table).count() == 4
    assert decontamination.find_leaks(rows, table.limit(0)).count() == 0


def test_leaks_without_the_last_sentence():
    questions = [f"What is {' '.join(WORDS[n:n + 30])}?" for n in (0, 100)]
    answers = [f"It is {WORDS[60]}.", f"It is {' '.join(WORDS[200:210])}."]
    index = decontamination.ItemIndex([(n, f"{questions[n]} {answers[n]}") for n in (0, 1)])
    for n in (0, 1):
        assert [leak[0] for leak in index.leaks(questions[n])] == [n]
        assert not index.leaks(answers[n])
    assert [leak[0] for leak in index.leaks(f"{questions[0]} It was {WORDS[60]}.")] == [0]


def test_wand_finds_all_above_threshold():
    random = np.random.default_rng(3)
    index = decontamination.ItemIndex([(n, " ".join(random.choice(WORDS[:80], 12))) for n in range(60)])
    for _ in range(50):
        terms = set(random.choice(len(index.words), 30, replace=False).tolist())
        scores = Counter()
        for term in terms:
            scores.update(dict(index.postings[term]))
        assert {at for at, score in scores.items() if score >= 0.4} == {at for at, _ in index.search(terms, 0.4)}


def test_neighbour_scores(spark):
    texts = [(" ".join(WORDS[n:n + 50]) if n % 2 else "$$$ %%% " * 40 + str(n)) for n in range(80)]
    labels = spark.createDataFrame([(n, n % 2) for n in range(80)], "doc_id long, quality int")
    rows = neighbours.held_out_scores(docs(spark, *texts, None, ""), labels).collect()
    assert len(rows) == 82 and all(0 <= r["score"] <= 1 for r in rows)
    assert all(r["predicted"] == r["doc_id"] % 2 for r in rows if r["doc_id"] < 80 and r["held_out"])


def test_pieces_round_trip(spark):
    texts = [None, "", "  a\n\n b▁c 漢𝕏\x00 _12_", "the same text", "the same text", "x" * 3000]
    encoded = pieces.encode_samples(docs(spark, *texts), pieces.default_model(), 3)
    rows = pieces.decode_samples(encoded, pieces.default_model()).collect()
    assert all(r["text"] == (texts[r["doc_id"]] or "") for r in rows)
    by_doc = Counter(r["doc_id"] for r in rows)
    assert by_doc[0] == 1 and by_doc[3] == 3
    assert len({(r["doc_id"], tuple(r["ids"])) for r in rows}) == len(rows)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the piece model")
def test_samples_follow_their_probabilities():
    lattice = pieces.Lattice([" that"], pieces.Vocabulary(pieces.default_model()))
    samples = pieces.sample_segmentations(lattice, [np.array([0])] * 4000, 2, list(range(4000)))
    first = Counter(tuple(found[0][0].tolist()) for found in samples)
    for steps, count in first.most_common(2):
        assert count / 4000 == pytest.approx(lattice.chance[list(steps)].prod(), abs=0.03)


def test_duplicates_are_dropped_by_row(spark):
    other = " ".join(WORDS[100:300])
    rows = [(1, LONG), (1, other), (2, other), (2, "a third text"), (3, LONG), (4, "x"), (4, "x"), (None, "y"), (5, "y")]
    kept = near_duplicates.drop_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r["doc_id"] or 0, r["text"]) for r in kept)) == sorted(
        [(0, "y"), (1, LONG), (1, other), (2, "a third text"), (4, "x")])


def test_texts_without_spaces(spark):
    letters = [chr(0x4e00 + n * 37 % 5000) for n in range(400)]
    copy = "".join(letters[:200] + ["\u3042"] + letters[201:])
    rows = near_duplicates.drop_duplicates(docs(spark, "".join(letters), copy, "".join(letters[::-1]))).collect()
    assert len(rows) == 2
    index = decontamination.ItemIndex([(7, "".join(letters[50:90]) + "\uff1f" + "".join(letters[90:110]))])
    assert [leak[0] for leak in index.leaks("".join(letters))] == [7]
    assert not index.leaks("".join(letters[::-1]))


def test_neighbour_scores_of_empty_tables(spark):
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    assert neighbours.held_out_scores(docs(spark), labels).count() == 0
    rows = neighbours.held_out_scores(docs(spark, "some text", None), labels.where("false")).collect()
    assert [(r["score"], r["predicted"]) for r in rows] == [(0.5, 0)] * 2
