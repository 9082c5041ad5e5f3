"""Corpus operators against brute force, round trips and held-out accuracy, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from premises.llm import decontamination, language, mixing, neighbours, personal_data, secrets, simhash, toxicity, warc

DOCUMENT = "doc_id long, text string, lang string, source string, extra string"


def documents(spark, texts, langs=None, sources=None):
    rows = [(i, t, (langs or {}).get(i), (sources or {}).get(i), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


@pytest.mark.parametrize("crowded", [2, 64])
def test_near_duplicate_groups_match_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(40)]
    for _ in range(80):  # copies with a word changed
        changed = rng.choice(texts[:6]).split()
        changed[rng.randrange(80)] = "other"
        texts.append(" ".join(changed))
    texts += ["", None, " \t", "one", "ONE", "two words", texts[0].upper()]
    rows = simhash.near_duplicate_groups(documents(spark, texts)).collect()
    prints = np.array([r["print"] for r in sorted(rows)]).astype(np.uint64)
    label = np.arange(len(texts))
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    while (label != (least := np.where(near, label, len(texts)).min(axis=1))).any():
        label = least
    assert [r["component_id"] for r in sorted(rows)] == label.tolist()


def test_leaked_items_are_found_and_clean_documents_left_alone(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(900)]
    items = [" ".join(rng.choices(words, k=rng.randint(4, 40))) + "." for _ in range(60)]
    filler = [" ".join(rng.choices(words, k=rng.choice([0, 5, 200, 900]))) for _ in range(80)]
    texts = [f"{a} {items[i % 60].upper()} {a}" if i % 2 else a for i, a in enumerate(filler)] + [None, ""]
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (98, "?!")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.leaked_items(documents(spark, texts), benchmark).collect()}
    assert found == {(i, i % 60) for i in range(80) if i % 2}
    assert decontamination.leaked_items(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_a_changed_word_in_a_short_last_sentence_hides_no_leak(spark):
    # Items made up for the test.
    start = "The river rises in the northern hills and crosses four valleys before it meets the sea near an old harbour town."
    items = [f"{start} {end}" for end in ("Boats rest there.", "Quiet.", "Fish are sold every morning.")]
    texts = [f"{start} {end}" for end in ("Boats sleep there.", "Silent.", "Fish are bought every morning.")]
    for item, text in zip(items, texts):
        benchmark = spark.createDataFrame([(1, item), (2, "Another item about something else entirely.")], "item_id long, text string")
        assert [r["item_id"] for r in decontamination.leaked_items(documents(spark, [text]), benchmark).collect()] == [1]


def test_block_max_search_equals_scoring_every_item():
    rng = random.Random(9)
    words = [f"t{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(3, 12)))) for i in range(70)]
    seen = {w: sum(w in t.split() for _, t in items) for w in words}
    index = decontamination.ItemIndex(items, seen, len(items), 8.0)
    for _ in range(200):
        terms = sorted({index.terms[w] for w in rng.choices(words, k=15) if w in index.terms})
        scores = np.zeros(len(items))
        for t in terms:
            np.add.at(scores, index.postings[t][0], index.postings[t][1])
        expected = {int(i): scores[i] for i in np.nonzero(scores >= 0.5)[0] if abs(scores[i] - 0.5) > 1e-6}
        got = {i: s for i, s in index.retrieve(terms, 0.5) if abs(s - 0.5) > 1e-6}
        assert got.keys() == expected.keys() and all(abs(got[i] - expected[i]) < 1e-9 for i in got)


def test_personal_data_spans(spark):
    # Made-up contact details and the usual test numbers of payment cards and accounts.
    texts = [
        "write a.b@example.org_c@d.ef or call +1 (389) 555-0100.",
        "1.2.3.4.5.6.7.8 and 256.1.1.1, card 4111 1111 1111 1111 not 4111 1111 1111 1112",
        "é😀 iban GB82 WEST 1234 5698 7654 32, phone 555-123-4567, order 555-123-4567",
        None,
        "",
    ]
    rows = {r[0]: r[1] for r in personal_data.personal_data(documents(spark, texts)).select("doc_id", personal_data.joined(F.col("found"))).collect()}
    assert rows[0] == "email:6:21,email:21:28,phone:37:54"
    assert rows[1] == "ip:0:7,ip:8:15,card:36:55"
    assert rows[2] == "iban:8:35,local_phone:43:55"
    assert rows[3] == rows[4] == ""


def test_account_numbers_end_where_the_next_word_begins(spark):
    # The usual sample numbers of several countries.
    accounts = [
        "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332", "PL61 1090 1014 0000 0712 1981 2874",
        "SE45 5000 0000 0583 9825 7466", "NO93 8601 1117 947", "DE89 3704 0044 0532 0130 00", "FR14 2004 1010 0505 0001 3M02 606",
    ]
    accounts += [a.replace(" ", "") for a in accounts]
    followers = ["", " Bitte", " BIC", " EUR", " 2024", " A", ", and", " BE68 5390 0754 7034"]
    cases = [(a, f) for a in accounts for f in followers]
    found = personal_data.personal_data(documents(spark, [f"to {a}{f}" for a, f in cases])).select("doc_id", F.expr("filter(found, s -> s.kind = 'iban')").alias("found"))
    for row in found.collect():
        account, follower = cases[row["doc_id"]]
        ends = [3 + len(account)] + [3 + len(account) + len(follower)] * follower.startswith(" BE68")
        assert [s["end"] for s in row["found"]] == ends, (account, follower)


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    texts = [" ".join(["w"] * rng.choice([0, 1, 40, 700])) for _ in range(300)] + [None]
    sources = {i: "abc"[min(2, i % 7)] if i % 11 else None for i in range(301)}
    rows = mixing.words_taken(documents(spark, texts, sources=sources)).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(301))
    by_source = {}
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").split()) and 0 <= r["taken"] <= 2 * r["size"]
        by_source.setdefault(r["source"], []).append(r)
    for part in by_source.values():
        assert abs(sum(r["taken"] for r in part) - part[0]["target"]) <= 1
    assert abs(sum(p[0]["target"] for p in by_source.values()) - 1.5 * sum(r["size"] for r in rows)) < 1e-6
    assert mixing.words_taken(documents(spark, [])).count() == 0


def test_targets_reshare_what_small_sources_cannot_give():
    assert mixing.targets([10, 100, 100]) == [20.0, 98.33333333333333, 196.66666666666666]
    assert mixing.targets([0, 10]) == [0.0, 15.0]


def test_neighbouring_leaves_share_a_shelf(monkeypatch):
    monkeypatch.setattr(neighbours, "SHELF_ROWS", 10)
    places = neighbours.shelves({2: 4, 3: 5, 5: 25, 7: 1}, 8)
    assert {leaf: tuple(places[leaf].tolist()) for leaf in (2, 3, 4, 5, 7)} == {2: (0, 1), 3: (0, 1), 4: (0, 0), 5: (1, 3), 7: (2, 1)}


@pytest.mark.parametrize("shelf_rows", [8192, 16])
def test_nearest_vectors(spark, monkeypatch, shelf_rows):
    monkeypatch.setattr(neighbours, "SHELF_ROWS", shelf_rows)
    rng = np.random.default_rng(2)
    vectors = [v.tolist() for v in rng.normal(size=(1500, 8))]
    vectors[7] = vectors[40] = vectors[60] = vectors[3]
    rows = [*enumerate(vectors), (2000, None), (2020, [0.0] * 8), (2040, [float("nan")] * 8), (2060, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=10).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, 1500, 20))
    points, hits = np.array(vectors), 0
    for query, near in found.items():
        scores = points @ points[query]
        scores[query] = -np.inf
        assert [n[0] for n in sorted(near)] == list(range(1, 11)) and all(abs(scores[i] - s) < 1e-9 for _, i, s in near)
        hits += len(set(np.lexsort((np.arange(1500), -scores))[:10]) & {i for _, i, _ in near})
    assert hits / (10 * len(found)) >= 0.9


def test_archives_round_trip(spark):
    pages = [(1, "http://a/ b", "x" * 200), (2, None, "x" * 200), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "é\r\n\r\n" * 90_000)]
    rows = {r["page_id"]: r for r in warc.archive_round_trip(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for page, _, html in pages:
        data = (html or "").encode()
        assert (rows[page]["payload_bytes"], rows[page]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
    assert [(rows[i]["record_type"], rows[i]["refers_to"]) for i in (1, 2, 3, 4)] == [("response", None), ("revisit", 1), ("response", None), ("response", None)]


def test_damaged_archive_is_reported():
    member = warc.record(1, "u", b"payload", hashlib.sha256(b"other").hexdigest(), None)
    parts = iter([member, b""])
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_records(lambda n: next(parts)))
    parts = iter([member[:60], b"", b"", b""])
    with pytest.raises(ValueError):
        list(warc.read_records(lambda n: next(parts)))


def test_language_on_held_out_texts(spark):
    rng = random.Random(4)
    vocabulary = {"a": ["the", "house", "with", "water", "think"], "b": ["der", "zug", "über", "nicht", "schnell"]}
    texts = [" ".join(rng.choices(vocabulary["ab"[i % 2]], k=12)) for i in range(200)] + [None, "", "12 34!"]
    docs = documents(spark, texts, langs={i: "ab"[i % 2] for i in range(200)})
    samples = language.dictionaries(docs, F.col("doc_id") < 100)
    found = {r["doc_id"]: r for r in language.predict_language(docs, samples).collect()}
    assert all(found[i]["lang_pred"] == "ab"[i % 2] and 0.5 <= found[i]["score"] <= 1 for i in range(100, 200))
    assert {found[i]["lang_pred"] for i in (200, 201, 202)} == {"und"}


def test_secrets_by_pattern_and_by_format(spark):
    rng = random.Random(6)
    hexes = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(80)]
    texts = [f"some words here token = \"{h}\" more words" for h in hexes]
    # An invented credential without a keyword, shorter than the hex pattern asks for.
    texts += [f"left over {hexes[0][:20]}7 in a log", "TOKEN:abc paſſword=abcdefgh", None, ""]
    docs = documents(spark, texts)
    found = {r["doc_id"]: r for r in secrets.scan_documents(docs, secrets.fit_scanner(docs)).collect()}
    assert found[0]["base_spans"] == "assign:16:65,hex:25:65"
    assert found[80]["base_spans"] == "" and re.fullmatch(r"like_\w+:10:31", found[80]["spans"])
    assert found[81]["spans"] == found[82]["spans"] == found[83]["spans"] == ""
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(docs).collect()}
    assert masked[0] == 'some words here [SECRET]" more words' and masked[82] is None


def test_rare_secrets_and_late_words_are_learned(spark, monkeypatch):
    # Credentials made up for the test: many of one kind, and a single one of another behind a long text.
    monkeypatch.setattr(secrets, "EXAMPLES", 20)
    rng = random.Random(4)
    texts = [f"some words here token = {''.join(rng.choices('ghijkmnpqrstuvwxyz23456789', k=24))} more words" for _ in range(400)]
    texts.append(f"{'plain words ' * 300}{''.join(rng.choices('0123456789abcdef', k=40))} {'zebu ' * 50}")
    scanner = secrets.fit_scanner(documents(spark, texts).coalesce(1))
    assert set(scanner.automata) == {"assign", "hex"}
    assert scanner.words.log_likelihood("zebu") > scanner.words.log_likelihood("zuzu") + 5


def test_toxicity_is_learned_from_document_labels(spark):
    rng = random.Random(8)
    words = [f"plain{chr(97 + i % 26)}{i}" for i in range(200)]
    texts, labels = [], []
    for i in range(600):
        sentences = [" ".join(rng.choices(words, k=8)) for _ in range(rng.choice([1, 5, 60]))]
        if i % 5 == 0:
            sentences[rng.randrange(len(sentences))] += " grubvile" + rng.choice(["ly", "s", "ing"])
        texts.append(". ".join(sentences))
        labels.append((i, int(i % 5 == 0)))
    docs = documents(spark, [*texts, None, ""])
    model = toxicity.fit_on(docs, spark.createDataFrame(labels, "doc_id long, toxic int"), F.col("doc_id") < 400)
    found = {r["doc_id"]: r for r in toxicity.score_documents(docs, model).collect()}
    wrong = [i for i in range(400, 600) if (found[i]["score"] >= 0.3) != (i % 5 == 0)]
    assert len(wrong) <= 2
    span = found[400]["sentences"][0]
    assert "grubvile" in texts[400][span["start"] : span["end"]]
    assert found[600]["score"] == found[601]["score"] == 0
