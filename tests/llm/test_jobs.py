"""The corpus jobs against plain per-document Python over whole tables."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlake.llm import jobs
from ledgerlake.llm.tokens import tokenizer_file

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
A_TO_Z = {i: i + 32 for i in range(65, 91)}


def rows_of(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module")
def docs(spark, tables):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]


def encoded(name, docs, end):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [np.array([*x.ids, end], np.uint32) for x in tokenizer.encode_batch([t for _, t in docs], add_special_tokens=False)]


def in_order(rows, *keys):
    return sorted(rows, key=lambda r: [(r[k] is not None, r[k]) for k in keys])


def same(got, want):
    """Equal rows in any order."""
    def counted(rows):
        return Counter(tuple(sorted((k, v) for k, v in r.items())) for r in rows)
    a, b = counted(got), counted(want)
    assert a == b, (list((a - b).items())[:3], list((b - a).items())[:3])


def test_token_files(spark, tables, docs):
    got = in_order(rows_of(jobs.token_files(spark, tables)), "doc_id", "start")
    ids = encoded(jobs.BYTE_TOKENIZER, docs, 0)
    same([{k: r[k] for k in ("doc_id", "n_tokens", "ids_crc32")} for r in got],
         [{"doc_id": d, "n_tokens": len(x), "ids_crc32": zlib.crc32(x.tobytes())} for (d, _), x in zip(docs, ids)])
    start = 0
    for r in got:
        assert r["start"] == start
        start += r["n_tokens"]


def test_document_tokens(spark, tables, docs):
    ids = encoded(jobs.BYTE_TOKENIZER, docs, 0)
    same(rows_of(jobs.document_tokens(spark, tables)),
         [{"doc_id": d, "n_bytes": len(t.encode()), "n_tokens": len(x) - 1, "over_limit": len(x) > 513} for (d, t), x in zip(docs, ids)])


def test_packed_sequences(spark, tables, docs):
    got = rows_of(jobs.packed_sequences(spark, tables))
    ids = encoded(jobs.WORD_TOKENIZER, docs, 1)
    want = []
    for (d, _), x in zip(docs, ids):
        want += [{"doc_id": d, "start": k, "length": len(x[k:k + 2048]), "ids_crc32": zlib.crc32(x[k:k + 2048].tobytes()),
                  "doc_tokens": len(x)} for k in range(0, len(x), 2048)]
    same([{k: r[k] for k in want[0]} for r in got], want)
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    held = 0
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
        held += at
    assert held > 0.98 * 2048 * (len(sequences) - 1)


def test_document_quality(spark, tables, docs):
    got = rows_of(jobs.document_quality(spark, tables))
    want = []
    for d, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often, cover = Counter(windows), set()
        for k, w in enumerate(windows):
            if often[w] > 1:
                cover |= set(range(k, k + 5))
        seen, dups = set(), 0
        for line in text.split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line):
                dups += line in seen
                seen.add(line)
        want.append({"doc_id": d, "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
                     "n_dup_lines": dups, "n_repeat_words": len(cover), "base_failed": len(words) < 10 or 100 * len(cover) > 20 * len(words)})
    same([{k: r[k] for k in want[0]} for r in got], want)
    assert not any(r["kept"] and r["base_failed"] for r in got)
    assert sum(r["kept"] for r in got) > 0.7 * len(got)


def test_repeated_lines(spark, tables, docs):
    def key(line):
        return line.strip(" \t\n\v\f\r").translate(A_TO_Z)
    holders = defaultdict(set)
    for d, text in docs:
        for line in text.split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(d)
    last = {k: max((d for d in v if d is not None), default=None) for k, v in holders.items() if len(v) >= 5}
    want = []
    for d, text in docs:
        lines = text.split("\n")
        kept = [x for x in lines if key(x) not in last or last[key(x)] == d]
        want.append({"doc_id": d, "n_lines": len(lines), "n_dropped": len(lines) - len(kept),
                     "kept_sha256": hashlib.sha256("\n".join(kept).encode()).hexdigest()})
    assert any(r["n_dropped"] for r in want)
    same(rows_of(jobs.repeated_lines(spark, tables)), want)


def test_license_notices(spark, tables, docs):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    got = rows_of(jobs.license_notices(spark, tables))
    want = []
    for d, text in docs:
        words = WORD.findall(text.translate(A_TO_Z))
        places = [(k, label) for phrase, label in phrases.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        want.append({"doc_id": d, "n_words": len(words), "n_base": len(places), "first_word": min(starts, default=None),
                     "last_word": max(starts, default=None), "base_labels": ",".join(sorted({x for _, x in places}))})
    assert any(r["n_base"] for r in want)
    same([{k: r[k] for k in want[0]} for r in got], want)
    for r in got:
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1
    assert any("gpl-3.0" in r["labels"] for r in got)


def test_benchmark_passages(spark, tables, docs):
    owners = defaultdict(set)
    for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect():
        words = WORD.findall((r.text or "").translate(A_TO_Z))
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            owners[tuple(words[k:k + size])].add("" if r.item_id is None else str(r.item_id))
    sizes, want = {len(k) for k in owners}, []
    for d, text in docs:
        words = WORD.findall(text.translate(A_TO_Z))
        hit, items = set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in owners:
                    hit |= set(range(k, k + size))
                    items |= owners[tuple(words[k:k + size])]
        want.append({"doc_id": d, "n_words": len(words), "n_hit": len(hit), "n_items": len(items),
                     "items_sha256": hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), "contaminated": bool(hit)})
    assert any(r["n_hit"] for r in want)
    same(rows_of(jobs.benchmark_passages(spark, tables)), want)


def test_document_languages(spark, tables):
    docs = [r for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang").collect()]
    got = rows_of(jobs.document_languages(spark, tables))
    same([{k: r[k] for k in ("doc_id", "held_out")} for r in got],
         [{"doc_id": r.doc_id, "held_out": zlib.crc32(str("" if r.doc_id is None else r.doc_id).encode()) % 4 == 2} for r in docs])
    truth = {r.doc_id: r.lang for r in docs if r.lang and r.text and len(r.text) > 100}
    held = [r["lang_pred"] == truth[r["doc_id"]] for r in got if r["held_out"] and r["doc_id"] in truth]
    assert len(held) > 50 and sum(held) > 0.97 * len(held)
    assert all(0 <= r["score"] <= 1 for r in got)


def test_near_duplicate_classes(spark, tables, docs):
    """Classes join exactly the documents that chains of clearly similar texts join."""
    got = {(r["doc_id"]): r["class_id"] for r in rows_of(jobs.near_duplicate_classes(spark, tables)) if r["doc_id"] is not None}
    sets = {}
    for d, text in docs:
        words = text.translate(A_TO_Z).split()
        if d is not None and words:
            sets[d] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}
    holders = defaultdict(list)
    for d, s in sets.items():
        for x in s:
            holders[x].append(d)
    shared = Counter((a, b) for v in holders.values() for i, a in enumerate(v) for b in v[:i])
    missed, wrong = 0, 0
    for (a, b), n in shared.items():
        alike = n / (len(sets[a]) + len(sets[b]) - n)
        missed += alike >= 0.81 and got[a] != got[b]
    for d, c in got.items():
        if c != d and d in sets and c in sets:
            wrong += len(sets[c] & sets[d]) / len(sets[c] | sets[d]) < 0.3
    assert (missed, wrong) == (0, 0)


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_dataset_manifest(spark, tables):
    """Every digest and proof against a tree built level by level in plain Python."""
    def leaf(r, text):
        values = [None if v is None else str(v) for v in (r.doc_id, r.source, r.lang, r.n_chars, text)]
        return sha(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])

    def climb(nodes):
        """The root of some nodes, and for each the (siblings before, siblings after) of every level."""
        paths, owners = [[] for _ in nodes], [[k] for k in range(len(nodes))]
        while len(nodes) > 1:
            runs = range(0, len(nodes), 16)
            for k, below in enumerate(owners):
                a = k // 16 * 16
                for i in below:
                    paths[i].append((nodes[a:k], nodes[k + 1:a + 16]))
            owners = [sum(owners[a:a + 16], []) for a in runs]
            nodes = [sha(*nodes[a:a + 16]) for a in runs]
        return nodes[0], paths

    sources = defaultdict(list)
    for r in spark.read.parquet(f"{tables}/documents.parquet").collect():
        sources[r.source].append((r, leaf(r, r.text)))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    for s in order:
        sources[s].sort(key=lambda x: (x[0].doc_id is not None, x[0].doc_id, x[1]))
    trees = [climb([x for _, x in sources[s]]) for s in order]
    root, upper = climb([t for t, _ in trees])
    want = []
    for s, (subroot, paths), above in zip(order, trees, upper):
        for (r, own), path in zip(sources[s], paths):
            altered = r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and r.text is not None
            end = leaf(r, r.text.translate(A_TO_Z)) if altered else own
            for before, after in path + above:
                end = sha(*before, end, *after)
            want.append({"doc_id": r.doc_id, "leaf": own, "subroot": subroot, "root": root, "folded_root": end, "verified": end == root,
                         "proof_sha256": sha(*[x for before, after in path + above for x in before + after])})
    assert {r["verified"] for r in want} == {True, False}
    same(rows_of(jobs.dataset_manifest(spark, tables)), want)


def test_infilled_documents(spark, tables, docs):
    want = []
    for d, text in docs:
        draws = sha("1:", str("" if d is None else d))
        h = [int(draws[k:k + 8], 16) for k in range(0, 32, 8)]
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        low, high = sorted(x % (len(units) + 1) for x in h[:2])
        parts = ["".join(x) for x in (units[:low], units[low:high], units[high:])]
        plain = not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90
        form = "plain" if plain else "spm" if h[3] % 100 < 20 else "psm"
        output = {"plain": text, "psm": "<P>{0}<S>{2}<M>{1}", "spm": "<S>{2}<P>{0}<M>{1}"}[form]
        want.append({"doc_id": d, "n": len(units), "form": form, "prefix_chars": None if plain else len(parts[0]),
                     "middle_chars": None if plain else len(parts[1]), "output_sha256": sha(text if plain else output.format(*parts)),
                     "restored_sha256": sha(text)})
    assert {r["form"] for r in want} == {"plain", "psm", "spm"}
    same(rows_of(jobs.infilled_documents(spark, tables)), want)


def test_document_shards(spark, tables, docs):
    got = rows_of(jobs.document_shards(spark, tables))
    same([{k: r[k] for k in ("doc_id", "size", "text_crc32")} for r in got],
         [{"doc_id": d, "size": len(t.encode()) + 16, "text_crc32": zlib.crc32(t.encode())} for d, t in docs])
    slots, loads, groups, together = defaultdict(list), Counter(), Counter(), defaultdict(set)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        loads[r["shard"]] += r["size"]
        groups[r["size"], r["text_crc32"]] += r["size"]
        together[r["size"], r["text_crc32"]].add(r["shard"])
    assert all(sorted(x) == list(range(len(x))) for x in slots.values()) and set(slots) <= set(range(40))
    assert all(len(x) == 1 for x in together.values())
    # No schedule that keeps the largest group whole can leave less in its fullest shard.
    assert max(loads.values()) <= max(max(groups.values()), 1.02 * sum(loads.values()) / 40)
