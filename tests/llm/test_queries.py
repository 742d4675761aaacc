"""The corpus queries against brute force over a small folder of tables made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from array import array
from collections import Counter, defaultdict

import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from retail_lake.llm import queries

SPACES = "\x20\x09-\x0d"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _texts() -> list[str | None]:
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdeéßX", k=rng.randint(1, 9))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n))

    notice = "  This Notice stands in several documents "
    texts: list[str | None] = ["\n".join(prose(rng.randint(3, 40)) for _ in range(rng.randint(1, 7))) for _ in range(60)]
    texts += [f"{texts[i]}\n{notice if i % 2 else notice.upper()}\n{texts[i + 1]}" for i in range(6)]
    passage = prose(60)
    texts += [passage, f"{prose(5)} {passage} {prose(5)}", f"{passage} {passage}", texts[0], texts[0], texts[1] + " end"]
    texts += [None, "", " \t\n", "\n\n", "ab" * 700, "a\x1cb\x85c\u2028d", "<|endoftext|> x<s>  ▁▁ y\x00z 🙂\u0301", " " * 40 + "t"]
    # Invented credentials; the last ones are too short.
    texts += [
        'PassWord = "hunter2hunter2" token:abcdefgh12 api_key=short', "AKIA" + "Q7" * 8 + " " + "0123456789abcdef" * 2,
        "secret: " + "f" * 40, "AKIA123 token=abc", "é🙂 passwd='zyxwvuts.98' eyJ-eyJ-" * 2,
    ]
    return texts


URLS = [
    None, "", "no address", "https://Example.ORG/en/1x?q", "http://a.example.org/es/", "https://xample.org/es/", "https://shop.com/fr/a#b",
    "https://shop.com/de/", "https://SHOP.com?x=/fr/", "https://notcom/de/", "ftp://x.net/a/b", "x://y://z.org/p",
    *(f"https://site{i}.{'com/de' if i % 2 else 'org/en'}/page{i}" for i in range(60)),
]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return {3 * i - 50: t for i, t in enumerate(_texts())}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en" if i % 2 else None, f"src{i % 4}", None) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int")
    docs.repartition(5).write.parquet(f"{path}/documents.parquet")
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id bigint, url string").selectExpr("*", "cast(null as string) as html")
    pages.write.parquet(f"{path}/pages.parquet")
    item = next(t for t in texts.values() if t and len(t) > 300)[:150]
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _by_id(df) -> dict[int, dict]:
    rows = [r.asDict() for r in df.collect()]
    found = {next(iter(r.values())): r for r in rows}
    assert len(found) == len(rows)
    return found


def _sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def _crc(ids: list[int]) -> int:
    return zlib.crc32(array("I", ids).tobytes())


def _words(text: str) -> list[str]:
    return re.findall(f"[^{SPACES}]+", text)


def test_simhash_groups(spark, folder, texts):
    prints = {}
    for i, t in texts.items():
        words = _words((t or "").translate(LOWER))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] > group[b]:
                    group[a], changed = group[b], True
    got = _by_id(queries.simhash_groups(spark, folder))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in texts}


def test_repeated_bytes(spark, folder, texts):
    seen: set[bytes] = set()
    expected = {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            window = data[k : k + 100]
            if window in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(window)
        spans = len(re.findall(b"\1+", bytes(gone)))
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        expected[i] = {"doc_id": i, "n_bytes": len(data), "n_removed": sum(gone), "n_spans": spans, "kept_sha256": _sha(kept)}
    assert _by_id(queries.repeated_bytes(spark, folder)) == expected


def test_token_digests(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    expected, start = {}, 0
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 0]
        expected[i] = {"doc_id": i, "start": start, "n_tokens": len(ids), "ids_crc32": _crc(ids)}
        start += len(ids)
    assert _by_id(queries.token_digests(spark, folder)) == expected


def test_shared_lines(spark, folder, texts):
    lines = {i: (t or "").split("\n") for i, t in texts.items()}
    holders = defaultdict(set)
    for i, own in lines.items():
        for line in own:
            holders[re.sub(f"^[{SPACES}]+|[{SPACES}]+$", "", line).translate(LOWER)].add(i)
    expected = {}
    for i, own in lines.items():
        keys = [re.sub(f"^[{SPACES}]+|[{SPACES}]+$", "", line).translate(LOWER) for line in own]
        kept = [x for x, k in zip(own, keys, strict=True) if len(k) < 20 or len(holders[k]) < 3 or max(holders[k]) == i]
        expected[i] = {
            "doc_id": i, "n_lines": len(own), "n_dropped": len(own) - len(kept), "kept_sha256": _sha("\n".join(kept))
        }
    assert any(r["n_dropped"] for r in expected.values())
    assert _by_id(queries.shared_lines(spark, folder)) == expected


def test_url_verdicts(spark, folder):
    got = _by_id(queries.url_verdicts(spark, folder))
    assert len(got) == len(URLS)
    for i, url in enumerate(URLS):
        rest = (url or "").partition("://")[2]
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
        host = host.translate(LOWER)
        fitting = [
            (len(rule), verdict, rule)
            for verdict, rule in queries.URL_RULES
            if f".{host}".endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])
        ]
        _, verdict, rule = max(fitting, default=(0, None, None))
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule)
        assert got[i]["verdict"] == verdict if verdict else got[i]["verdict"] in ("allow", "block")


def test_quality_verdicts(spark, folder, texts):
    got = _by_id(queries.quality_verdicts(spark, folder))
    for i, t in texts.items():
        words = _words(t or "")
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {
            k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)
        }
        lines = [x for x in (t or "").split("\n") if _words(x)]
        expected = (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(repeated)
        )
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert r["base_failed"] == failed
        assert not (failed and r["kept"])


def test_curve_shards(spark, folder, texts):
    got = _by_id(queries.curve_shards(spark, folder))
    for i, t in texts.items():
        data = (t or "").encode()
        assert (got[i]["size"], got[i]["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
    slots = defaultdict(list)
    for r in got.values():
        slots[r["shard"]].append(r["slot"])
    assert set(slots) == set(range(8))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_packed_pieces(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_pieces(spark, folder).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == set(texts)
    for i, t in texts.items():
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        at = 0
        for p in sorted(pieces[i], key=lambda p: p["start"]):
            assert (p["start"], p["doc_tokens"]) == (at, len(ids))
            at += p["length"]
            assert p["ids_crc32"] == _crc(ids[p["start"] : at])
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 4096


BASE = {
    "assign": r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}


def test_secret_spans(spark, folder, texts):
    got = _by_id(queries.secret_spans(spark, folder))
    for i, t in texts.items():
        spans = []
        for place, (kind, pattern) in enumerate(BASE.items()):
            for m in re.finditer(pattern, t or "", re.I | re.A if kind == "assign" else 0):
                if len(m[2] if kind == "assign" else m[0]) >= {"assign": 8, "access": 16, "hex": 32}[kind]:
                    spans.append((m.start(), place, f"{kind}:{m.start()}:{m.end()}"))
        counts = Counter(s[2].split(":")[0] for s in spans)
        assert [got[i][f"n_{kind}"] for kind in BASE] == [counts[kind] for kind in BASE]
        assert got[i]["base_sha256"] == _sha(",".join(s[2] for s in sorted(spans)))
        assert {s[2] for s in spans} <= set(got[i]["spans"].split(","))


def test_piece_round_trip(spark, folder, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model")
    expected = {}
    for i, t in texts.items():
        ids = model.encode(t or "")
        expected[i] = {
            "doc_id": i, "n_tokens": len(ids), "ids_sha256": _sha(",".join(map(str, ids))), "decoded_sha256": _sha(model.decode(ids))
        }
    assert _by_id(queries.piece_round_trip(spark, folder)) == expected


def test_pipeline_packs_what_its_stages_keep(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = set(texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        now = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert now <= left and now, name
        left = now
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == left
