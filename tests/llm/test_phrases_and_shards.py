"""Collocations, shards and repaired conversations against plain versions."""

import hashlib
import itertools
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from basketlens.llm import collocations, conversations, queries, sharding


def plain_collocations(rows, least, longest, top):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = defaultdict(list)
    for (lang, *words), a in f.items():
        if len(words) < 2 or a < least:
            continue
        if any(b >= a and len(o) > len(words) + 1 and o[0] == lang and any(list(o[1 + i:1 + i + len(words)]) == words for i in range(len(o) - len(words))) for o, b in f.items() if b >= least):
            continue
        cuts = [(1000 * a * n[lang] // (f[lang, *words[:k]] * f[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found[lang].append((-score, -a, " ".join(words).encode(), f[lang, *words[:k]], f[lang, *words[k:]]))
    return {(lang, i + 1, p.decode(), -a, left, right, n[lang], -s) for lang, x in found.items() for i, (s, a, p, left, right) in enumerate(sorted(x)[:top])}


def texts():
    draw = random.Random(5)
    words = ["Red", "red", "tea", "pot", "élan", "a", "of", "new", "york", "city"]
    rows = []
    for i in range(400):
        body = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(draw.randrange(30)))
        rows.append((draw.choice(["en", "de", None]), body + draw.choice(["", "New York City", "the tea pot of steel"])))
    return rows + [("en", None), ("fr", ""), (None, "!?"), ("en", " \t ")]


@pytest.mark.parametrize(("least", "top"), [(8, 2000), (3, 5)])
def test_collocations_match_a_plain_count(spark, least, top):
    rows = texts()
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(5)
    got = {tuple(r) for r in collocations.collocations(table, least=least, top=top).collect()}
    assert got == plain_collocations(rows, least, 5, top) and got


def test_phrases_with_equal_fingerprints_are_counted_apart(spark, monkeypatch):
    """Fingerprints of one value: every count then rests on the texts."""
    monkeypatch.setattr(collocations, "mix", lambda x: x & np.uint64(0))
    text = collocations._Text(np.frombuffer(b"tea pot tea cup tea pot", np.uint8), np.array([0, 23]), np.zeros(1, np.uint64))
    first, prints = text.runs(2)
    start, end = text.start[first], text.end[first + 1]
    assert len(np.unique(prints)) == 1
    assert collocations._equal(text.data, start, end, start[[0] * 5], end[[0] * 5]).tolist() == [True, False, False, False, True]


@pytest.mark.parametrize("clash", [False, True])
def test_each_run_of_a_text_is_passed_on_once(monkeypatch, clash):
    """Once with its count, or in parts that add up where other runs have its fingerprint."""
    if clash:
        monkeypatch.setattr(collocations, "mix", lambda x: x & np.uint64(0))
    body = b"tea pot tea cup tea pot"
    text = collocations._Text(np.frombuffer(body, np.uint8), np.array([0, len(body)]), np.zeros(1, np.uint64))
    got, passed = Counter(), 0
    for first, width, counts in collocations._distinct(text, 3, np.full(1 << 17, 255, np.uint8)):
        phrases = collocations._strings(text.data, text.start[first], text.end[first + width - 1]).to_pylist()
        passed += len(phrases)
        for phrase, n in zip(phrases, counts.tolist(), strict=True):
            got[phrase] += n
    words = body.decode().split()
    assert got == Counter(" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(7 - k))
    assert clash or passed == len(got)


def test_collocations_of_an_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_shards_are_even_gapless_and_grow_into_the_new_one(spark):
    rows = spark.range(20000).selectExpr("id doc_id", "'x' shard", "id slot", "id % 3 _note").repartition(7)
    got = sharding.shard_rows(rows, 24).toPandas()
    assert len(got) == 20000 and set(got.shard) == set(range(24))
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    assert got.shard.value_counts().between(650, 1020).all()
    moved = got[got.shard != got.grown_shard]
    assert set(moved.grown_shard) == {24} and 600 < len(moved) < 1000
    more = sharding.shard_rows(rows.coalesce(1), 25).toPandas()
    assert dict(zip(got.doc_id, got.grown_shard)) == dict(zip(more.doc_id, more.shard))


def test_shards_of_odd_rows(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "b"), (3, "c"), (3, "c")], "doc_id long, text string")
    got = sharding.shard_rows(rows, 4).collect()
    assert len({r.shard for r in got if r.doc_id is None}) == len({r.shard for r in got if r.doc_id == 3}) == 1
    assert sharding.shard_rows(rows.limit(0), 4).count() == 0
    assert {r.shard for r in sharding.shard_rows(rows, 1).collect()} == {0}


def test_jump_hash_follows_its_definition():
    def plain(key, shards):
        at, move = 0, 0
        while move < shards:
            at, key = move, (key * int(sharding.STEP) + 1) % 2**64
            move = int((at + 1) * (2.0**31 / ((key >> 33) + 1)))
        return at
    keys = [0, 1, 2**63, 2**64 - 1, *(random.Random(1).randrange(2**64) for _ in range(500))]
    for shards in (1, 2, 24, 1000):
        assert sharding.jump_hash(np.array(keys, np.uint64), shards).tolist() == [plain(k, shards) for k in keys]


def test_document_shards_have_sizes_and_checksums(spark, tmp_path):
    import zlib
    rows = [(1, "héllo"), (2, ""), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r["size"], r.text_crc32, r.law) for r in queries.sharded_documents(spark, str(tmp_path)).collect()}
    assert got == {i: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode()), "key") for i, t in rows}


def plain_repair(codes):
    """All edits of a few turns, one by one: the cheapest that give a sound conversation, ties to the least."""
    best = None
    options = {0: "DR", 1: "D", 2: "D", 3: "DR"}
    for edits in itertools.product(*(options[c // 4] + ("K" if c % 4 and c // 4 in (0, 3) else "") for c in codes)):
        for gaps in itertools.product(range(3), repeat=len(codes) + 1):
            if sum(gaps) > 4:
                continue
            for fresh in itertools.product("ua", repeat=sum(gaps) + edits.count("R")):
                roles, audit, cost, pick = "", "", 0, iter(fresh)
                for code, edit, gap in zip((*codes, None), (*edits, ""), gaps, strict=True):
                    roles += "".join(next(pick) for _ in range(gap))
                    audit += "I" * gap + edit
                    cost += 2 * gap + {"D": 3, "R": 2, "K": 0, "": 0}[edit] + (edit in ("K", "R") and code // 4 == 3)
                    roles += next(pick) if edit == "R" else " sua"[code % 4] if edit == "K" else ""
                if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best):
                    best = (cost, audit)
    return best


def test_cheapest_repair_matches_all_edits():
    draw = random.Random(3)
    kinds = [r + 4 * f for f in (0, 1, 3) for r in range(4)]
    cases = [bytes(c) for n in range(3) for c in itertools.product(kinds, repeat=n)]
    cases += [bytes(draw.choice(kinds) for _ in range(n)) for n in (3, 3, 3, 3, 4, 4, 4) for _ in range(4)]
    for codes in cases:
        assert conversations.cheapest_repair(codes) == plain_repair(codes), list(codes)


def plain_diagnosis(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    codes, seen, out = [], set(), []
    for _, role, text in rows:
        role, text = role or "", text or ""
        said = text.strip(" \t\n\x0b\x0c\r")
        fault = 1 if not said else 2 if (role, text) in seen else 3 if said[-1] not in ".!?" else 0
        seen.add((role, text))
        codes.append(max(0, " sua".find(role[:1] or " ")) + 4 * fault)
        out.append((role, text))
    cost, audit = conversations.cheapest_repair(bytes(codes))
    turns = [r[0] for r in rows if r[0] is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    kept, last, at = [], "", 0
    for edit in audit:
        role, text = ("", "") if edit == "I" else out[at]
        at += edit != "I"
        if edit in "IR":
            role = "assistant" if last == "u" else "user"
        if edit != "D":
            kept.append(f"{role}:{text}")
            last = role[0]
    faults = [sum(c // 4 == f for c in codes) for f in (1, 2, 3)]
    pairs = [" sua"[a % 4] + " sua"[b % 4] for a, b in zip(codes, codes[1:])]
    return (gaps, *faults, sum(p not in ("su", "ua", "au") for p in pairs), cost, audit), kept


def test_conversations_are_repaired_like_one_by_one(spark):
    """Turns made up for the test: wrong order, copies, blanks and cut sentences."""
    draw = random.Random(9)
    roles, said = ["user", "user", "assistant", "assistant", "system", "tool", "", None], ["Yes.", "No!", "Why?  ", "well", "", " \n", None, "Yes. But", "é."]
    rows = [(c, draw.choice([None, *range(8)]), draw.choice(roles), draw.choice(said)) for c in range(60) for _ in range(draw.randrange(1, 9))]
    rows += [(100, i, ["user", "assistant"][i % 2], f"Turn {i}.") for i in range(3000)] + [(100, 7, "user", "Again.")] * 2000 + [(None, 1, "user", "Hm.")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string").repartition(6)
    found = conversations.diagnose(table)
    got = {r.conv_id: tuple(r)[1:] for r in found.collect()}
    turns = defaultdict(list)
    for r in conversations.repaired_turns(table, found).collect():
        turns[r.conv_id].append(r)
    digests = {r.conv_id: r.sha256 for r in conversations.repaired_turns(table, found, content=False).collect()}
    want = defaultdict(list)
    for conv, *turn in rows:
        want[conv].append(tuple(turn))
    assert set(got) == set(want)
    for conv, given in want.items():
        facts, kept = plain_diagnosis(given)
        assert got[conv] == facts, (conv, given)
        new = sorted(turns[conv], key=lambda r: r.position)
        assert [f"{r.role}:{r.text}" for r in new] == kept
        if kept:
            assert digests[conv] == new[-1].sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest()
    assert conversations.diagnose(table.limit(0)).count() == 0


def test_phrases_are_counted_in_little_memory():
    words = np.random.default_rng(5).integers(0, 5000, 500_000)
    texts = pa.array([" ".join(f"w{w}" for w in part) for part in np.split(words, 500)])
    batch = pa.RecordBatch.from_arrays([pa.array(np.zeros(500, np.int64)), pa.array(["en"] * 500), texts], ["salt", "lang", "text"])
    every = SimpleNamespace(value=np.full(1 << 17, 255, np.uint8))
    for step in (collocations._counts(range(3, 6), every), collocations._phrases(5, every)):
        tracemalloc.start()
        for _ in step(iter([batch])):
            pass
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 100 << 20
