"""Corpus operators against brute force on small rows made up for these tests, odd rows included."""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retail_lake.llm import credentials, decontaminate, line_dedup, packing, quality, repeats, simhash, token_shards
from retail_lake.llm.common import row_key
from retail_lake.llm.hilbert import assign_shards, hilbert_index
from retail_lake.llm.perfect_hash import PerfectHash
from retail_lake.llm.url_filter import UrlModel, filter_urls

SCHEMA = "doc_id bigint, text string, source string, row string"  # row: a name the operators use too


def _rows() -> list[tuple]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(300)]
    texts = ["\n".join(" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(rng.randint(1, 6))) for _ in range(40)]
    shared = " ".join(rng.choices(words, k=50))
    texts += [texts[0], texts[1], texts[2] + " end", f"{texts[3]}\n{shared}", f"{shared}\n{texts[4]}", f"X {shared} y\n{shared}"]
    texts += [None, "", " \t\n", "ab" * 400, "word " * 30_000]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "x") for i, t in enumerate(texts)]
    return rows + [rows[5], rows[5]]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    path = os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"
    for result in (
        simhash.near_duplicates(none), simhash.keep_first(none), repeats.remove_repeats(none),
        line_dedup.drop_common_lines(none), quality.judge(none), quality.keep_good(none), packing.pack(none, path, 2),
        assign_shards(none, ["source", "doc_id"], 8, ["doc_id"]), credentials.find_secrets(none),
        decontaminate.find_items(none, spark.createDataFrame([], "item_id bigint, text string")),
    ):
        assert result.count() == 0


def test_covering_masks_hide_every_pair_of_bits():
    masks = simhash.covering_masks(2)
    assert all(any(not m >> i & 1 and not m >> j & 1 for m in masks) for i in range(64) for j in range(64))


def test_near_duplicate_groups_equal_union_find(docs, rows):
    prints = {i: simhash.fingerprint(t, 3) % 2**64 for i, t, *_ in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in got} == group and len(got) == len(rows)
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_links_keep_to_the_radius_and_others_are_refused(spark):
    found = spark.createDataFrame([(0,), (0b1001,), (0b1011,), (1 << 40,)], "fp bigint")
    pairs = {frozenset(r) for r in simhash.links(found, 1).collect()}
    assert pairs == {frozenset((0b1001, 0b1011)), frozenset((0, 1 << 40))}
    for radius in (0, 3):
        with pytest.raises(ValueError, match="radius"):
            simhash.near_duplicates(found.selectExpr("fp as doc_id", "'a' as text"), radius=radius)


def test_repeated_bytes_equal_a_scan_of_all_windows(docs, rows):
    seen, expected = set(), {}
    for i, text, *_ in sorted(dict((r[0], r) for r in rows).values(), key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for a in range(len(raw) - 99):
            if raw[a : a + 100] in seen:
                gone[a : a + 100] = b"\1" * 100
            seen.add(raw[a : a + 100])
        expected[i] = len(re.findall(b"\1+", gone)), bytes(c for c, g in zip(raw, gone, strict=True) if not g)
    assert {r.doc_id: (r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()} == expected


def test_repeats_shuffle_texts_once(spark, docs):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")  # small tables would be joined without a shuffle
    try:
        kept = repeats.remove_repeats(docs)
        kept.collect()
    finally:
        spark.conf.set(name, before)
    plan = kept._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in plan, plan


def test_token_shards_round_trip_and_lookup(spark, docs, rows, scratch):
    path = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"
    token_shards.write_token_shards(docs, f"{scratch}/ids", path, end_id=0)
    whole, start, expected = Tokenizer.from_file(path), 0, []
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((i, start, len(ids), zlib.crc32(array("I", ids).tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_shards.read_digests(spark, f"{scratch}/ids").collect())) == expected
    found = {r.doc_id: zlib.crc32(r.ids) for r in token_shards.fetch_ids(spark, f"{scratch}/ids", [7, 2, 99_999]).collect()}
    assert found == {i: crc for i, _, _, crc in expected if i in (2, 7)}


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).integers(0, 2**63, 5_000).astype(np.uint64)
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(5_000))


def test_lines_in_three_documents_stay_in_the_last(spark):
    line = "A line that several documents have"
    data = [(i, f"own {i}\n {line.upper() if i % 2 else line}\t\nshort", None, None) for i in range(6)] + [(9, None, None, None)]
    got = {r.doc_id: r for r in line_dedup.drop_common_lines(spark.createDataFrame(data, SCHEMA)).collect()}
    assert [got[i].n_dropped for i in (0, 4, 5, 9)] == [1, 1, 0, 0]
    assert got[0].text == "own 0\nshort" and got[5].text == data[5][1] and got[9].text is None


def test_url_rules_decide_and_trees_separate_the_rest(spark):
    urls = [(i, f"https://{'shop' if i % 2 else 'a1b2c3d4e5'}{i}.example.net/{'news' if i % 2 else 'x9' * 20}/{i}") for i in range(400)]
    ruled = [(1000 + i, u.replace("example.net", "good.org" if i % 2 else "bad.org")) for i, u in urls]
    odd = [(5000, None), (5001, ""), (5002, "no address"), (5003, "HTTP://A.Good.ORG")]
    pages = spark.createDataFrame(urls + ruled + odd, "page_id bigint, url string")
    got = {r.page_id: r for r in filter_urls(pages, [("allow", "good.org/"), ("block", "bad.org/")]).collect()}
    assert len(got) == 804 and got[5003].host == "a.good.org" and got[5003].rule is None and got[5000].host == ""
    assert all(got[1000 + i].verdict == ("allow" if i % 2 else "block") for i in range(400))
    assert sum(got[i].verdict == ("allow" if i % 2 else "block") for i in range(400)) >= 380


def test_a_repeated_url_is_one_example(spark):
    urls = [(f"https://a{i}.{'good' if i % 2 else 'bad'}.org/", f"a{i}.org", "/", i % 2) for i in range(40)]
    labelled = spark.createDataFrame(urls, "url string, host string, path string, blocked int")
    first = labelled.orderBy(F.xxhash64("url", "blocked")).limit(1)
    many = labelled.unionByName(first.crossJoin(spark.range(500)).drop("id"))
    once, repeated = UrlModel(labelled, 30, trees=1), UrlModel(many, 30, trees=1)
    assert 0 < repeated.share < 1 and repeated.share == once.share


def test_boilerplate_is_rejected_and_copies_are_not(spark):
    rng = random.Random(5)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    notice, copied = "all rights reserved " + text(50), "\n".join(text(30) for _ in range(4))
    data = [(i, f"{text(20)}\n{notice}", "h", None) for i in range(30)]
    data += [(100 + i, copied, "h", None) for i in range(40)] + [(200 + i, f"{text(90)}\n{notice}", "h", None) for i in range(3)]
    kept = {r.doc_id: r.text for r in quality.keep_good(spark.createDataFrame(data, SCHEMA)).collect()}
    assert set(kept) == set(range(100, 140)) | {200, 201, 202}
    assert kept[100] == copied and notice not in kept[200]


def test_menu_of_several_lines_is_frequent_beside_many_copies(spark):
    rng = random.Random(6)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    menu, copied = [text(20) for _ in range(5)], "\n".join(text(30) for _ in range(4))
    data = [(i, "\n".join([*menu, text(10)]), "h", None) for i in range(22)]
    data += [(100 + i, copied, "h", None) for i in range(3_000)]
    got = {r.doc_id: r for r in quality.judge(spark.createDataFrame(data, SCHEMA)).collect()}
    assert all(sorted(got[i].frequent) == [0, 1, 2, 3, 4] and not got[i].kept for i in range(22))
    assert all(got[100 + i].frequent is None and got[100 + i].kept for i in range(3_000))


def test_curve_steps_to_neighbours_and_shards_are_even(docs, rows):
    cells = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    place = hilbert_index(cells, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()
    slots = defaultdict(list)
    for r in assign_shards(docs, ["source", "doc_id"], 8, ["doc_id"]).collect():
        slots[r.shard].append(r.slot)
    assert sum(map(len, slots.values())) == len(rows)
    assert {len(s) for s in slots.values()} <= {len(rows) // 8, len(rows) // 8 + 1}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_tell_texts_with_the_same_beginning_apart(spark):
    rng = random.Random(2)
    data = [(i, None, f"https://www.example.org/{rng.randrange(64):02}", None) for i in range(512)]
    sources = defaultdict(set)
    for r in assign_shards(spark.createDataFrame(data, SCHEMA), ["source", "doc_id"], 8, ["doc_id"]).collect():
        sources[r.shard].add(r.source)
    assert len(sources) == 8 and max(map(len, sources.values())) <= 36


def test_packed_pieces_hold_every_id_once(docs, rows):
    path = os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"
    whole, pieces, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for p in packing.pack(docs, path, 2, 512).collect():
        pieces[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    copies = Counter(r[0] for r in rows)
    for i, text, *_ in rows:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert sum(p.length for p in pieces[i]) == copies[i] * len(ids)
        assert all(bytes(p.ids) == array("I", ids[p.start : p.start + p.length]).tobytes() for p in pieces[i])
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert sum(p.length for p in own) <= 512


def test_items_are_found_when_edited_and_not_in_other_texts(spark, docs, rows):
    rng = random.Random(8)
    items = [(i, " ".join("".join(rng.choices("aeionrst", k=5)) for _ in range(40))) for i in range(20)] + [(50, None), (51, "x")]
    edited = [(1000 + i, "before " + t.upper().replace("A", "", 6).replace(" ", "\n ", 5) + " after", None, None) for i, t in items[:20]]
    got = decontaminate.find_items(
        docs.unionByName(spark.createDataFrame(edited, SCHEMA)), spark.createDataFrame(items, "item_id bigint, text string")
    )
    # Document 45 has the short item as a word of its own.
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(1000 + i, i) for i in range(20)} | {(45, 51)}


def test_short_items_are_whole_words_and_the_limit_itself_is_allowed(spark):
    item = "".join(random.Random(4).choices("abcdefghijklmnopqrst", k=100))
    texts = ["So: 6 x  7 = 42.", "16 x 7 = 42", "6 x 7 = 421", "6 x 7", "= 42", "é6 x 7 = 42", item[:40] + "?" * 20 + item[60:], item[:40] + "?" * 21 + item[61:]]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA).coalesce(1)
    items = spark.createDataFrame([(1, "6 X 7 = 42"), (2, item), (3, " ")], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id, r.distance, r.first_word, r.n_words) for r in decontaminate.find_items(docs, items).collect()}
    # One edit is allowed in the short item, also where it leaves a whole word out or joins it to a letter.
    assert got == {(0, 1, 0, 1, 5), (1, 1, 1, 0, 5), (2, 1, 1, 0, 5), (5, 1, 2, 0, 5), (6, 2, 20, 0, 1)}


def test_windows_with_shifted_characters_are_few_edits_apart():
    rng = random.Random(9)
    text = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n)).encode()
    for size in (*decontaminate.WINDOWS, 56):
        item = text(400)
        own = [item[:size], b"x" + item[: size - 1], item[1 : size + 1], text(size)]
        index = decontaminate.ItemIndex([(0, item)], 0.8)
        whole, zeros = np.frombuffer(b"".join(own), np.uint8), np.zeros(4, np.int64)
        got = index._edits(whole, np.arange(4) * size, zeros, zeros, size)
        assert got[0] == 0 and got[1] <= 2 / size and got[2] == 1 / size and got[3] > decontaminate.MOST_EDITS


def test_copied_credentials_are_examples_and_own_ones_live(spark):
    # All credentials here are made up for the test.
    example, own = "token = ghp_" + "Ab1" * 12, "é token: ghp_" + "Zy9" * 12
    data = [(i, f"see {example}", f"owner{i}", None) for i in range(4)] + [(9, own, "owner9", None), (10, "password=short", None, None)]
    docs = spark.createDataFrame(data, SCHEMA)
    found = {len(r.secrets): [(s.kind, s.start, s.end, s.live) for s in r.secrets] for r in credentials.find_secrets(docs).collect()}
    assert found == {1: [("assign", 4, 4 + len(example), False)], 2: [("assign", 2, len(own), True), ("service", 9, len(own), True)]}


def test_private_keys_are_told_apart_by_their_whole_body(spark):
    # All keys here are made up for the test; like real ones of a type, they begin with the same line.
    rng = random.Random(7)
    line = lambda n=64: "".join(rng.choices("ABCDEFGHabcdefgh0123456789+/", k=n))
    first = line()
    begin, end = "-----BEGIN OPENSSH PRIVATE KEY-----", "-----END OPENSSH PRIVATE KEY-----"
    keys = ["\n".join([begin, first, line(), line(20) + "==", end]) for _ in range(12)]
    keys[1] = keys[1].replace("\n", "\\n")
    keys[2] = keys[2].replace("\n", "\r\n    ")
    keys[3] = keys[3].replace("\n", " ")
    keys[4] = keys[4].replace(begin, f"{begin}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0123456789ABCDEF\n")
    keys[5] = "\n".join(keys[5].split("\n")[:3])  # cut off
    copied = "\n".join([begin, first, line(), end])
    texts = [f"my key:\n{k}\nand more words" for k in keys] + [copied, copied.replace("\n", "\n  "), copied.replace("\n", "\\n")]
    docs = spark.createDataFrame([(i, t, f"owner{i}", None) for i, t in enumerate(texts)], SCHEMA)
    found = docs.withColumn("row", row_key()).join(credentials.find_secrets(docs), "row").collect()
    got = {r.doc_id: [r.text[s.start : s.end] for s in r.secrets if s.kind == "private" and s.live] for r in found}
    assert got == {i: [k] for i, k in enumerate(keys)}


def test_many_private_key_headers_and_a_long_body_are_searched_quickly(spark):
    # Made up for the test: no real key looks like this.
    begin = "-----BEGIN PRIVATE KEY-----\n"
    texts = [begin * 30_000, begin + ("Ab1+" * 16 + "\n") * 30_000, begin + "A-b: c\n" * 30_000]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    assert [len(r.secrets) for r in credentials.find_secrets(docs).collect()] == [1]


@pytest.mark.parametrize("part", ["eyJ-", "eyJa.", "token ", "AKIAQ ", "://a:", "-----BEGIN ", "0123456789abcdef" * 2])
def test_long_texts_of_secret_beginnings_are_searched_quickly(spark, part):
    docs = spark.createDataFrame([(1, part * (1_000_000 // len(part)), "s")], "doc_id bigint, text string, source string")
    began = time.monotonic()
    credentials.find_secrets(docs).count()
    assert time.monotonic() - began < 30


def _edited(text: str, edits: int, rng: random.Random) -> str:
    letters = list(text)
    for at in sorted(rng.sample(range(len(letters)), edits), reverse=True):
        letters[at : at + 1] = rng.choice([[], [rng.choice("abcde")], [rng.choice("abcde"), letters[at]]])
    return "".join(letters)


def test_edited_items_are_found_whatever_their_length_and_block(spark, monkeypatch):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(2_000)]
    items = [" ".join(rng.choices(words, k=rng.choice([5, 9, 20, 60, 150]))) for _ in range(150)]
    copies = [_edited(t, decontaminate.most_edits(len(t), 0.8), rng) for t in items]
    docs = [(i, f"{' '.join(rng.choices(words, k=40))} {c} {' '.join(rng.choices(words, k=40))}") for i, c in enumerate(copies)]
    # Edits beside spaces can cost more than one once spaces are single, so true copies are counted first.
    true = {i for i, t in docs if decontaminate.best_match(items[i].encode(), decontaminate.normal(t))[0] <= decontaminate.most_edits(len(items[i]), 0.8)}
    docs = spark.createDataFrame(docs, "doc_id bigint, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_items(docs, benchmark).collect()}
    assert len(true) > 100 and sum((i, i) in found for i in true) >= 0.9 * len(true)
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 20_000)
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find_items(docs, benchmark).collect()} == found


def test_short_items_are_found_as_words_also_when_edited(spark):
    texts = ["In PARID, ok", "comparison", "pari", "see paris", "the bat\nsat", "the cat", "sat on", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "Paris"), (2, "the cat sat"), (3, "ok"), (4, " ")], "item_id bigint, text string")
    found = sorted(tuple(r)[1:] for r in decontaminate.find_items(docs, items).collect())
    assert found == [(0, 1, 1, 1, 1), (0, 3, 0, 2, 1), (2, 1, 1, 0, 1), (3, 1, 0, 1, 1), (4, 2, 1, 0, 3)]
