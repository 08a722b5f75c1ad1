"""Secret scans on texts and secrets made up for the tests."""

import hashlib
import re

import numpy as np
import pytest

from payerlake.llm import secrets

LETTERS = list("abcdefghijkmnopqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789")


def prose(random, size=60):
    words = ["the", "patient", "was", "seen", "on", "Monday", "at", "clinic", "4411", "and", "left", "early.", "Then,", "he"]
    return " ".join(random.choice(words, size))


@pytest.fixture(scope="module")
def field():
    random = np.random.default_rng(1)
    passages = [secrets.passage(prose(random) + (' token = "' + "0a1b2c3d" * 4 + '" ' if n % 5 == 0 else " ") + prose(random), n)
                for n in range(400)]
    return secrets.train(secrets.with_made_up_secrets(passages, random))


def brute_force(text):
    """Known forms by their wording: every longest match, the short ones dropped."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(
        r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        text) if len(m.group(2)) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m.group()) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m.group()) >= 24])


def test_known_forms():
    random = np.random.default_rng(2)
    parts = ["token", "TOKEN=", "secret: ", "api_key='", "apikey", " ", "=", '"', "abc", "AKIA", "AKIA" + "Z9" * 9, "f" * 23, "0f" * 12,
             "é", "\n", "passwd", "paſſword=abcdefg", "toKen=abcdefg", "x.y=", "Password :  longvalue"]
    for _ in range(3000):
        text = "".join(random.choice(parts, 9))
        assert list(map(tuple, secrets.known_forms(text))) == brute_force(text)


def test_skipping_certain_tokens_changes_no_tag():
    random = np.random.default_rng(3)
    for _ in range(300):
        field = secrets.Field({}, random.normal(0, 1, (3, 3)))
        scores = random.normal(0, 2, (40, 3)) + np.array([2, 0, 0])
        assert (secrets.decode_sparse(scores, field) == secrets.decode(scores, field.follow)).all()


def test_viterbi_finds_the_best_chain():
    random = np.random.default_rng(4)
    scores, follow = random.normal(size=(6, 3)), random.normal(size=(3, 3))
    chains = np.stack(np.meshgrid(*[range(3)] * 6, indexing="ij"), axis=-1).reshape(-1, 6)
    value = scores[np.arange(6), chains].sum(axis=1) + follow[chains[:, :-1], chains[:, 1:]].sum(axis=1)
    assert (secrets.decode(scores, follow) == chains[value.argmax()]).all()


def test_marginals_match_all_chains():
    random = np.random.default_rng(5)
    scores, follow = random.normal(size=(1, 4, 3)), random.normal(size=(3, 3))
    chains = np.stack(np.meshgrid(*[range(3)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    weight = np.exp(scores[0, np.arange(3), chains].sum(axis=1) + follow[chains[:, :-1], chains[:, 1:]].sum(axis=1))
    marginal, pairs = secrets._marginals(scores, follow, np.array([[True, True, True, False]]))
    for tag in range(3):
        assert marginal[0, 1, tag] == pytest.approx(weight[chains[:, 1] == tag].sum() / weight.sum())
        assert pairs[0, 0, tag, 2] == pytest.approx(weight[(chains[:, 0] == tag) & (chains[:, 1] == 2)].sum() / weight.sum())


def test_unknown_forms_are_found_and_prose_is_not(field):
    random = np.random.default_rng(6)
    tagger = secrets.Tagger(field)
    found = clean = 0
    for _ in range(200):
        before, secret = prose(random), "ghx_" + "".join(random.choice(LETTERS, 32))
        spans = tagger.find(f"{before} {secret} {prose(random)}")
        found += spans == [(len(before) + 1, 3, len(before) + 1 + len(secret))]
        clean += not tagger.find(prose(random))
    assert found >= 180 and clean >= 198


def test_scan_of_odd_rows(spark, field):
    key = "AKIA" + "Q7" * 8
    texts = [None, "", " ", f"é {key}", f"é {key}", 'Token="' + "0a" * 12 + '"', "word " * 50_000 + key]
    docs = spark.createDataFrame([(n, text, 1) for n, text in enumerate(texts)], "doc_id long, text string, found int")
    rows = {r["doc_id"]: r for r in secrets.find_secrets(docs.union(docs.where("doc_id = 3")), field).collect()}
    assert [rows[n]["spans"] for n in range(3)] == [""] * 3
    assert rows[0]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert rows[3]["spans"] == rows[4]["spans"] == "access:2:22" and rows[6]["n_access"] == 1
    assert rows[5]["spans"] == "assign:0:31,hex:7:31" and (rows[5]["n_assign"], rows[5]["n_hex"]) == (1, 1)
    assert secrets.find_secrets(docs.limit(0)).count() == 0
    assert secrets.find_secrets(docs).count() == len(texts)
