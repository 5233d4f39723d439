"""Operators on small made-up tables, against plain versions of themselves."""

from __future__ import annotations

import random
from urllib.parse import urljoin

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.components import components
from tessera.llm.jobs import URL_RULES, mixed_sources, read_table, tokenizer_json
from tessera.llm.licenses import scan_licenses
from tessera.llm.mixing import mix_sources
from tessera.llm.near_vectors import near_vectors
from tessera.llm.ngram_join import ngram_join
from tessera.llm.packing import pack
from tessera.llm.personal_data import find_personal_data, learn_tagger, redact
from tessera.llm.quality import held_out, quality_scores
from tessera.llm.repeats import _pieces, remove_repeats
from tessera.llm.top_k import top_k
from tessera.llm.url_filter import canonical_address, filter_urls, resolved
from tests.conftest import data_dir

DOCUMENT = "doc_id long, text string, source string, tokens string, mix_pass string"


def _corpus() -> list[tuple]:
    """Prose, edited copies, a passage in several texts, odd rows, clashing columns."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(20, 90))) for _ in range(30)]
    passage = " ".join(rng.choices(words, k=50))
    texts += [texts[0], texts[1] + " more", texts[2] + "\n" + passage, passage + " " + texts[3],
              None, "", "   ", "one two", "One  two", "er " * 300, "long " + "x" * 50_000]
    return [(i, t, "big" if i % 3 else None, "t", "m") for i, t in enumerate(texts)] \
        + [(None, texts[4], "small", None, None)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(_corpus(), DOCUMENT)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENT)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 3)]
    got = {r[0]: r[1] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


def _without_repeats(rows: list[tuple]) -> dict:
    """Size, removed bytes and rest of each text, from a scan of all passages."""
    seen, want = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            part = data[s:s + 100]
            if part in seen:
                gone[s:s + 100] = b"\1" * 100
            seen.add(part)
        want[doc_id] = (len(data), sum(gone), bytes(c for c, g in zip(data, gone) if not g))
    return want


def _rest(documents) -> dict:
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], bytes(r["kept"]))
            for r in remove_repeats(documents).collect()}


def test_repeats_match_a_scan_of_all_passages(documents, nothing):
    assert _rest(documents) == _without_repeats(_corpus()) and remove_repeats(nothing).count() == 0


def test_repeats_around_a_common_line(spark):
    """One line in all texts, with other or partly equal text beside it."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    some = lambda k: " ".join(rng.choices(words, k=k))
    beside = [some(12) for _ in range(5)]
    rows = []
    for i in range(400):
        line = "this line of eighty bytes or so stands in each and every one of the texts here"
        before = rng.choice(beside) if i % 7 == 0 else some(12)
        after = rng.choice(beside) if i % 5 == 0 else some(12)
        rows.append((i, f"{before}\n{line}\n{after}"))
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    pieces = table.selectExpr("doc_id", "crc32(cast(text as binary)) as tag", "cast(text as binary) as text") \
                  .mapInArrow(_pieces, "gram long, content long, doc_id long, tag long, start long")
    # No anchor brings more than a few pieces of each block together.
    assert pieces.where("content >= 0").groupBy("gram").count().agg(F.max("count")).first()[0] <= 3 * 16
    assert _rest(table) == _without_repeats(rows)


def test_repeated_rows_keep_their_first_passages(spark):
    rng = random.Random(1)
    some = lambda k: " ".join(f"w{rng.randrange(300)}" for _ in range(k))
    passage = some(40)
    rows = [(i, f"{some(20)} {passage} {some(20)}") for i in range(6)]
    table = spark.createDataFrame(rows + rows, "doc_id long, text string")
    assert _rest(table) == _without_repeats(rows)


def test_similar_documents_match_all_pairs(documents, nothing):
    sets = {}
    for doc_id, text, *_ in _corpus():
        w = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
    group = {d: d for d in sets if d is not None}
    for _ in group:
        for a in group:
            for b in group:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r[0]: (r[1], r[2]) for r in ngram_join(documents).collect()}
    assert got.pop(None) == (len(sets[None]), group[4])
    assert got == {d: (len(sets[d]), group[d]) for d in group}
    assert ngram_join(nothing).count() == 0


def test_similar_documents_around_the_threshold(spark):
    """One passage with own words of each text before, after or amid it."""
    rng = random.Random(11)
    passage = [f"p{i}" for i in range(60)]
    texts = []
    for i in range(120):
        own = [f"o{i}_{j}" for j in range(rng.randint(0, 16))]
        at = rng.choice([0, 60, 60, 3, 57])
        texts.append(passage[:at] + own + passage[at:])
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    reach = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((reach[a], reach[b]))
                reach = [low if r == high else r for r in reach]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in ngram_join(rows).collect()}
    assert got == dict(enumerate(reach)) and 1 < len(set(reach)) < len(reach)


def test_similar_documents_with_repeated_and_null_ids(spark):
    base = [f"w{i}" for i in range(60)]
    rows = [(7, " ".join(base)), (7, "quite another text with words of its own"), (None, " ".join(base[::-1])),
            (3, " ".join(base + ["more"])), (9, " ".join(["more"] + base[::-1]))]
    got = sorted(tuple(r) for r in ngram_join(spark.createDataFrame(rows, "doc_id long, text string"))
                 .select(F.coalesce("doc_id", F.lit(-1)), "n_shingles", "component_id").collect())
    assert got == [(-1, 56, 9), (3, 57, 3), (7, 4, 7), (7, 56, 3), (9, 57, 9)]


def test_packing_holds_every_token_once(documents, nothing):
    pieces = [r.asDict() for r in pack(documents, tokenizer_json()).collect()]
    total = {}
    for p in pieces:
        total.setdefault(p["doc_id"], []).append(p)
    assert len(total) == len(_corpus())
    for own in total.values():
        own.sort(key=lambda p: p["start"])
        assert [p["start"] for p in own] == [sum(q["length"] for q in own[:i]) for i in range(len(own))]
        assert sum(p["length"] for p in own) == own[0]["doc_tokens"]
    sequences = {}
    for p in sorted(pieces, key=lambda p: p["offset"]):
        assert p["offset"] == sequences.get(p["sequence_id"], 0)
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(sequences.values()) <= 2048
    tokenizer = Tokenizer.from_str(tokenizer_json())
    for doc_id, text, *_ in _corpus():
        ids = np.frombuffer(b"".join(p["ids"] for p in total[doc_id]), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    assert pack(nothing, tokenizer_json()).count() == 0


def test_mixing_keeps_all_documents(documents, nothing):
    mixed = mix_sources(documents)
    assert mixed.columns == documents.columns
    assert mixed.select("doc_id").distinct().count() == len(_corpus())
    assert mixed.agg(F.max("mix_pass")).first()[0] <= 2
    assert mix_sources(nothing).count() == 0


def test_mixture_has_whole_documents(spark):
    root = data_dir("sf0.001")
    assert mixed_sources(spark, root).columns == [*read_table(spark, root, "documents").columns, "mix_pass"]


def test_personal_data_is_found_and_redacted(spark, nothing):
    rows = [(i, f"write to ann{i}@mail.example.com from 10.0.{i}.1 now", "s", None, None)
            for i in range(20)] + [(20, None, None, None, None), (21, "none here", "s", None, None)]
    table = spark.createDataFrame(rows, DOCUMENT)
    tagger = learn_tagger(table)
    spans = {r[0]: [s["kind"] for s in r[1] if s["pattern"]] for r in find_personal_data(table, tagger).collect()}
    assert spans == {**{i: ["email", "ip"] for i in range(20)}, 20: [], 21: []}
    texts = {r["doc_id"]: r["text"] for r in redact(table, tagger).collect()}
    assert texts[3] == "write to [EMAIL] from [IP] now" and texts[20] is None
    assert learn_tagger(nothing) is None and redact(nothing, None).count() == 0


def test_quality_on_held_out_texts(spark, nothing):
    rng = random.Random(9)
    prose = lambda: " ".join(rng.choices(["the", "house", "was", "old", "and", "quiet"], k=60)) + "."
    junk = lambda: " ".join(rng.choices(["BUY!!", "$$$", "NOW###", "%%%"], k=60))
    rows = [(i, junk() if i % 6 == 0 else prose(), "s", None, None) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 6 > 0)) for i in range(600)], "doc_id long, quality int")
    scored = quality_scores(spark.createDataFrame(rows, DOCUMENT), labels)
    wrong = scored.where("held_out and predicted <> cast(doc_id % 6 > 0 as int)").count()
    assert wrong == 0 and scored.where("held_out").count() > 80
    alone = quality_scores(spark.createDataFrame(rows[:3], DOCUMENT), labels.limit(0))
    assert {r["score"] for r in alone.collect()} == {0.5}
    assert quality_scores(nothing, labels).count() == 0


def test_license_phrases_and_passages(spark):
    table = spark.createDataFrame(
        [(1, "x Licensed under the Apache License, Version 2.0. y"), (2, None), (3, "nothing"),
         (4, "Redistribution and use in source and binary forms, with or without modification, are "
             "permitted provided that")], "doc_id long, text string")
    got = {r["doc_id"]: ({p["label"] for p in r["places"]}, {s["label"] for s in r["spans"]}, r["n_words"])
           for r in scan_licenses(table).collect()}
    assert got == {1: ({"apache"}, {"apache"}, 10), 2: (set(), set(), 0), 3: (set(), set(), 1),
                   4: (set(), {"bsd"}, 16)}


def test_license_passages_with_foreign_words_and_of_later_clauses(spark):
    """Made-up texts that quote licences with edits or without their opening."""
    texts = [
        "Redistribution and use in source and binary forms, with or without modifications, are "
        "permitted provided that the following conditions are met",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, "
        "INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY",
        "The precise terms and conditions for copying, distribution and zebra modification follow. "
        "This License refers to version 3 of the GNU General Public License."]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: {(s["label"], s["start"], s["end"]) for s in r["spans"]}
           for r in scan_licenses(table).collect()}
    assert ("bsd", 0, 21) in got[0] and ("mit", 0, 23) in got[1]
    assert "gpl" in {label for label, *_ in got[2]}


def test_urls_take_the_verdict_of_their_aliases(spark):
    pages = spark.createDataFrame(
        [(1, "http://a.example.org/es/1"), (2, "https://copy.net/x?utm_source=1"), (3, "http://other.net/y"),
         (4, None), (5, "no address"), (6, "http://EXAMPLE.com/de/2#t")], "page_id long, url string")
    links = spark.createDataFrame([("https://copy.net/x", "http://a.example.org/es/1")],
                                  "url string, target string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in filter_urls(pages, URL_RULES, links).collect()}
    assert got == {1: ("example.org/es/", "block"), 2: (None, "block"), 3: (None, "allow"),
                   4: (None, "allow"), 5: (None, "allow"), 6: ("com/de/", "block")}


def test_relative_links_lead_to_pages_of_their_site(spark):
    pages = spark.createDataFrame(
        [(1, "http://example.org/es/1"), (2, "http://example.org/x/2"), (3, "http://other.net/a"),
         (4, "http://other.net/b"), (5, "http://third.net/c")], "page_id long, url string")
    links = spark.createDataFrame(
        [("http://example.org/x/2", "/es/1"), ("http://other.net/a", "b?utm_medium=q"),
         ("http://third.net/c", "mailto:c@third.net"), ("http://third.net/c", None)],
        "url string, target string")
    got = {r["page_id"]: r["verdict"] for r in
           filter_urls(pages, [("block", "example.org", "/es/"), ("block", "other.net", "/b")], links).collect()}
    assert got == {1: "block", 2: "block", 3: "block", 4: "block", 5: "allow"}
    # One script sends visitors to many sites; its pages differ in their query only.
    pages = spark.createDataFrame([(1, "http://go.net/out?u=a", None), (2, "http://go.net/out?u=b&utm_source=x", None),
                                   (3, "http://go.net/out?u=b", None), (3, "http://go.net/out?u=b", None)],
                                  "page_id long, url string, verdict string")
    links = spark.createDataFrame([("http://go.net/out?u=a", "http://example.org/es/1"),
                                   ("http://go.net/out?u=b", "http://example.org/en/2")], "url string, target string")
    got = filter_urls(pages.union(spark.createDataFrame([(4, "http://example.org/es/1", None)], pages.schema)),
                      [("block", "example.org", "/es/")], links).collect()
    assert sorted((r["page_id"], r["verdict"]) for r in got) == \
        [(1, "block"), (2, "allow"), (3, "allow"), (3, "allow"), (4, "block")]
    base = "http://a.net/b/c/d;p?q"
    cases = {t: urljoin(base, t) for t in ["g", "./g", "g/", "/g", "//g.net/x", "?y", "#s", "../g", "../..",
                                           "../../../g", "g/../h", "..", ".", "https://h.net/../k", "/x?a=b/../c"]}
    table = spark.createDataFrame(list(cases.items()), "target string, want string")
    wrong = table.withColumn("got", resolved(F.col("target"), F.lit(base))) \
                 .where(~canonical_address(F.col("got")).eqNullSafe(canonical_address(F.col("want"))))
    assert wrong.collect() == []


def test_vectors_with_odd_rows(spark):
    table = spark.createDataFrame(
        [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.99, 0.1], 1), (3, [0.0, 1.0], 1),
         (4, [1.0, 0.0], 2), (5, None, 1), (6, [float("nan"), 1.0], 1), (7, [0.0, 0.0], 1),
         (8, [1.0, 0.0], None)], "vec_id long, embedding array<double>, label int")
    got = {r[0]: tuple(r[1:]) for r in near_vectors(table).collect()}
    alone = {i: (0, i, True) for i in range(3, 9)}
    assert got == {0: (2, 0, True), 1: (2, 0, False), 2: (2, 0, False), **alone}
    best = [tuple(r) for r in top_k(table, F.col("vec_id") == 0, k=3).orderBy("rank").collect()]
    assert best == [(0, 1, 1, 65536), (0, 2, 4, 65536), (0, 3, 8, 65536)]
    assert near_vectors(table.limit(0)).count() == 0
    assert top_k(table.limit(0), F.col("vec_id") == 0).count() == 0
