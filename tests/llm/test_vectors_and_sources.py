"""Vector codes, source audits and shards against brute force, on small rows made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

from agora.llm import sharding, source_audit, vector_codes

VECTORS = "vec_id long, embedding array<double>, label int, code int, error string"


def coded_plainly(rows, parts, entries, rounds, scale=256):
    """The codes by the definition alone: every part against every entry."""
    kept = [(i, [math.floor(scale * x) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    width = len(kept[0][1]) // parts
    cut = [[tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for _, v, _ in kept]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for v in cut:
                members[nearest(v[p], book)[1]].append(v[p])
            books[p] = [tuple(sum(x) // len(x) for x in zip(*found)) if found else entry for found, entry in zip(members, book)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    return sorted((str(i), "".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for (i, _, _), f in zip(kept, found)), books


def test_vector_codes_match_brute_force(spark):
    pick = random.Random(3)
    rows = [(i, [pick.gauss(0, 0.1 if i % 3 else 1) for _ in range(8)], i % 4 or None) for i in range(900)]
    rows += [(i, [0.25] * 8, 7) for i in range(900, 1300)]  # one vector very often
    rows += [(5, rows[5][1], 1), (None, [0.5] * 8, None), (-3, None, 1), (-2, [None] + [0.1] * 7, 1), (-1, [math.nan] * 8, 1),
             (-4, [math.inf] * 8, 1), (2000, [-40000.0] * 8, 2)]
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], VECTORS)
    codes, books = vector_codes.compress_vectors(table, parts=4, entries=20, rounds=3)
    want, entries = coded_plainly(rows, 4, 20, 3)
    got = vector_codes.with_label_errors(codes).collect()
    assert sorted((str(r.vec_id), r.code, r.error) for r in got) == want
    assert books.tolist() == [[list(e) for e in book] for book in entries]
    for row in got:
        assert row.label_error == sum(r.error for r in got if r.label == row.label)


def test_vector_codes_of_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0], None, 1, "")], VECTORS)
    codes, _ = vector_codes.compress_vectors(table, parts=2)
    assert [tuple(r) for r in codes.collect()] == [(1, None, "0000", 0)]
    assert vector_codes.compress_vectors(table.limit(0))[0].count() == 0


DOCUMENTS = "doc_id long, text string, lang string, source string, term string, n int, path int, value int, shard int"


def audited_plainly(rows, least_docs, top_terms):
    docs = [(lang or "", source or "", [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in
                                        re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]) for _, text, lang, source in rows]
    want = []
    for lang in {lang for lang, _, _ in docs}:
        holders, counts, whole = Counter(), defaultdict(Counter), Counter()
        for _, source, words in (d for d in docs if d[0] == lang):
            holders.update(set(words))
            counts[source].update(words)
            whole.update(words)
        kept = [w for w in holders if holders[w] >= least_docs]
        share = lambda found: {w: 1 + 10**9 * (found[w] + 1) // (sum(found[k] for k in kept) + len(kept)) for w in kept}
        shares, q = {source: share(found) for source, found in counts.items()}, share(whole)
        differ = lambda a, b: (a - b) ** 2 // b
        for source, p in shares.items():
            pairs = [(-sum(differ(p[w], r[w]) for w in kept), other.encode()) for other, r in shares.items() if other != source]
            terms = [(-differ(p[w], q[w]), w.encode()) for w in kept if counts[source][w] and p[w] > q[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                want += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(want)


def test_source_audit_matches_brute_force(spark, monkeypatch):
    pick = random.Random(5)
    words = ["the", "The", "café", "CAFÉ", "漢字", "a1b", "x-ray", "don't", "Ä", "😀"] + [f"w{chr(97 + i)}" for i in range(26)]
    rows = [(i, " ".join(pick.choices(words, weights=range(len(words), 0, -1), k=pick.randint(0, 30))), pick.choice(["en", "de", None]),
             pick.choice(["s1", "s2", "s2", "s2", "S3", "é", None])) for i in range(150)]
    rows += [rows[0]] * 20 + [(None, None, "fr", "s1"), (1, "", "fr", "s2"), (2, "one once", "it", "s1"), (3, "long " * 5000, "en", "s1")]
    table = spark.createDataFrame([(*row, "x", 1, 2, 3, 4) for row in rows], DOCUMENTS)
    monkeypatch.setattr(source_audit, "PIECE_BYTES", 50)
    got = source_audit.audit_sources(table, top_terms=7)
    assert sorted(map(tuple, got.collect())) == audited_plainly(rows, 3, 7)
    assert source_audit.audit_sources(table.limit(0)).count() == 0


def test_each_branch_of_words_is_visited_once():
    words = [("de", [1, 2, 3], 2), ("de", [1, 2, 4], 5), ("de", [1, 3], 1), ("en", [1, 2], 7)]
    assert [(item, list(above), n) for item, above, n in source_audit.branches(words)] == [
        (3, [1, 2], 2), (4, [1, 2], 5), (2, [1], 7), (3, [1], 1), (2, [1], 7)]


SHARDED = "doc_id long, size long, link long, home int, group string"


def dealt(spark, rows, shards):
    got = sharding.deal_to_shards(spark.createDataFrame([(*row, 1, "x") for row in rows], SHARDED), shards).collect()
    assert sorted((r.doc_id, r.size, r.link or 0) for r in got) == sorted((i, size, link or 0) for i, size, link in rows)
    slots, sizes, places = defaultdict(list), Counter(), defaultdict(set)
    for r in got:
        slots[r.shard].append((r.slot, r.doc_id))
        sizes[r.shard] += r.size
        places[r.link].add(r.shard)
    for found in slots.values():
        assert [slot for slot, _ in sorted(found)] == list(range(len(found)))
        assert [i for _, i in sorted(found)] == sorted(i for _, i in found)
    return sizes, places, got


def test_shards_are_even_and_keep_links_together(spark):
    pick = random.Random(2)
    rows = [(i, pick.randint(16, 300), i // 3 if i < 3000 else None) for i in range(6000)]  # half of them in threes
    rows += [(i, 100, 10**9) for i in range(6000, 11000)]  # one link with a third of all
    sizes, places, got = dealt(spark, rows, 8)
    mean = sum(sizes.values()) / 8
    assert all(abs(sizes[shard] - mean) < 0.015 * mean for shard in range(8))
    assert len(places.pop(10**9)) <= 4
    places.pop(None)
    assert all(len(shards) == 1 for shards in places.values())
    assert sorted(map(tuple, got)) == sorted(map(tuple, dealt(spark, rows[::-1], 8)[2]))


def test_shards_fill_up_where_all_documents_are_linked(spark):
    sizes, places, _ = dealt(spark, [(i, 50, i // 2) for i in range(8000)], 4)
    assert all(abs(sizes[shard] - 100000) < 1500 for shard in range(4))
    assert sum(len(shards) > 1 for shards in places.values()) == 0


def test_shards_of_few_and_odd_documents(spark):
    dealt(spark, [(1, 10**6, None), (2, 16, None), (2, 16, None), (3, 0, 5), (4, 0, 5)], 4)
    assert dealt(spark, [], 4)[2] == []
