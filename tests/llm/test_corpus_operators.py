"""The corpus operators against brute force, exact round trips and held-out labels.

All texts, credentials and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from formfold.llm import bpe, encoding, jobs, language, neighbours, packing, quality, quality_rules, secrets, sharding, simhash, token_counts
from formfold.sources.tables import read_table

ODD_TEXTS = [None, "", " ", "a", "\n\n", "same text here", "same text here", "word " * 3000, "é漢😀 \t x", "<|endoftext|> end"]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, shard string, offset string"


def documents(spark, texts, **more):
    rows = [(i, t, "en", f"s{i % 3}", None if t is None else len(t), "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def words(rng, n):
    return " ".join(rng.choice(["ab", "cd", "ef", "gh", "ij", "kl", "mn"]) + str(rng.randint(0, 40)) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, ODD_TEXTS)


def ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def tokenizer(name):
    t = Tokenizer.from_file(jobs.vocabulary(name))
    t.no_padding()
    t.no_truncation()
    return t


def test_encoders_match_the_tokenizers_library():
    rng = random.Random(5)
    letters = [*"abcdefgxyzABC é'\n\t12½²!$漢😀Σİ<>/", "'ll", "the ", "ing", "  ", "</w>", "<|endoftext|>"]
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 30))) for _ in range(3000)] + ["a" * 3000, "abab" * 500]
    byte, word = tokenizer(jobs.BYTE_VOCABULARY), tokenizer(jobs.WORD_VOCABULARY)
    own = bpe.word_bpe(jobs.vocabulary(jobs.WORD_VOCABULARY))
    for text in texts:
        assert ids(encoding.encoder(jobs.vocabulary(jobs.BYTE_VOCABULARY)).encode(text)) == byte.encode(text, add_special_tokens=False).ids
        expected = word.encode(text, add_special_tokens=False).ids
        packed = own.encode(text)
        assert ids(packed) == expected, text
        assert own.decode(packed) == word.decode(expected, skip_special_tokens=False)


def test_very_long_white_space_encodes_as_in_the_tokenizers_library():
    byte, own = tokenizer(jobs.BYTE_VOCABULARY), encoding.encoder(jobs.vocabulary(jobs.BYTE_VOCABULARY))
    for text in (" " * 2_000_000, "ab" + "\n" * 2_000_000 + "cd", "a" + " " * 1_000_000 + "b", "a" + " \n" * 9000 + "\u3000b", " " * 10_000 + "<"):
        assert ids(own.encode(text)) == byte.encode(text, add_special_tokens=False).ids


def test_packing_matches_best_fit_decreasing():
    rng = random.Random(1)
    for capacity, n in ((10, 200), (64, 500), (1, 3)):
        lengths = sorted((rng.randint(1, capacity) for _ in range(n)), reverse=True)
        plan = packing.plan_packing(Counter(lengths), capacity)
        used = len({s + i for _, k, s, _ in plan for i in range(k)})
        rooms: list[int] = []
        for length in lengths:
            fits = [r for r in rooms if r >= length]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else capacity) - length)
        assert used == len(rooms)
    assert len(packing.plan_packing({}, 8)) == 0


def test_packed_pieces_fill_sequences_without_gaps(spark, odd):
    byte = tokenizer(jobs.BYTE_VOCABULARY)
    rows = jobs.pack_documents(odd).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_document[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(ODD_TEXTS):
        whole = np.array([*byte.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted(by_document[i], key=lambda r: r.piece)
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
        assert sum(r.length for r in pieces) == len(whole)
        assert all(r.length == jobs.SEQUENCE_TOKENS for r in pieces[1:])
        assert all(zlib.crc32(whole[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in pieces)
    for placed in by_sequence.values():
        placed.sort(key=lambda r: r.offset)
        assert [r.offset for r in placed] == [0, *np.cumsum([r.length for r in placed])[:-1]]
        assert sum(r.length for r in placed) <= jobs.SEQUENCE_TOKENS
    assert jobs.pack_documents(odd.limit(0)).count() == 0


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(3)
    base = [words(rng, 120).split() for _ in range(12)]
    texts = [*ODD_TEXTS]
    for _ in range(150):
        near = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            near[rng.randrange(len(near))] = "changed"
        texts.append(" ".join(near))
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [simhash.fingerprint(t or "", 3) & (2**64 - 1) for t in texts]
    group = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i in range(len(texts)):
            least = min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3)
            if least < group[i]:
                group[i], changed = least, True
    assert [found[i].component_id for i in range(len(texts))] == group
    assert len(set(group)) < len(texts) - 50


def test_close_pairs_are_complete(spark):
    rng = random.Random(4)
    values = {rng.getrandbits(64) for _ in range(40)}
    for v in list(values):
        for n in (1, 2, 3, 4):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), n)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    pairs = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    expected = {frozenset((a, b)) for a in signed for b in signed if a != b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert {frozenset(p) for p in pairs} == expected


def plain_fingerprint(text):
    """SimHash by counting bits one by one."""
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in re.split("[ \t-\r]+", words) if w]
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_plain_counting():
    rng = random.Random(11)
    for text in [*ODD_TEXTS, "Ärger A B", *(words(rng, rng.randint(1, 40)).title() for _ in range(50))]:
        assert simhash.fingerprint(text or "", 3) & (2**64 - 1) == plain_fingerprint(text)


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    rng = random.Random(6)
    texts = [*ODD_TEXTS[:7], *["hot text " * 9] * 900, *(words(rng, rng.randint(1, 60)) for _ in range(1800))]
    rows = sharding.shard_by_bytes(documents(spark, texts).withColumn("slot", F.lit("own")), shards=8).collect()
    assert len(rows) == len(texts)
    size, slots = Counter(), defaultdict(list)
    for r in rows:
        assert r.text == texts[r.doc_id]
        size[r.shard] += len((r.text or "").encode()) + 1
        slots[r.shard].append(r.slot)
    assert max(size.values()) - min(size.values()) <= 2 * max(len(t or "") for t in texts) + 2
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_by_bytes(documents(spark, []), shards=8).count() == 0


def test_document_shards_job(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: (r.text or "").encode() for r in read_table(spark, folder, "documents").collect()}
    rows = jobs.document_shards(spark, folder).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


KEY = "AKIA" + "Q7" * 10  # made up
SECRET_TEXTS = [
    *ODD_TEXTS[:5],
    f"é😀 token = abcdefgh and {KEY}, secret: token: abcdefgh",
    'API_KEY="0123456789abcdef0123456789abcdef" passwd=short AKIAQ',
    "password: hunter22, password: hunter22",
    "password: hunter22, password: hunter22",
]


def expected_spans(text):
    rules = [(r.kind, re.compile(r.pattern), r) for r in secrets.RULES]
    found = [(m.start(), k, m.end(), kind) for k, (kind, p, r) in enumerate(rules) for m in p.finditer(text or "") if len(m[r.group]) >= r.least]
    return [(s, e, kind) for s, _, e, kind in sorted(found)]


def test_secret_spans_and_the_ledger(spark):
    versions = documents(spark, SECRET_TEXTS)
    blobs = secrets.unseen_blobs(versions, secrets.RULES, ledger=None)
    findings = secrets.scan_blobs(blobs)
    rows = {r.doc_id: r for r in secrets.secrets_by_path(versions, findings).collect()}
    for i, text in enumerate(SECRET_TEXTS):
        assert [(s.start, s.end, s.kind) for s in rows[i].spans] == expected_spans(text)
    ledger = secrets.update_ledger(blobs)
    more = documents(spark, [*SECRET_TEXTS, "a new text"])
    assert [r.text for r in secrets.unseen_blobs(more, secrets.RULES, ledger).collect()] == ["a new text"]
    newer = (secrets.Rule("hex", r"[0-9a-f]{24,}", 0, 24, version=2),)
    assert secrets.unseen_blobs(more, newer, ledger).count() == len({t or "" for t in SECRET_TEXTS}) + 1
    masked = [r.text for r in jobs.mask_document_secrets(versions).orderBy("doc_id").collect()]
    assert masked[:5] == SECRET_TEXTS[:5]
    assert masked[5] == "é😀 [secret] and [secret], secret: token: abcdefgh"
    assert masked[6] == '[secret]" passwd=short AKIAQ'
    assert masked[7] == masked[8] == "[secret], [secret]"


def test_a_second_scan_reads_only_new_texts(spark, tmp_path):
    ledger = str(tmp_path)
    versions = documents(spark, SECRET_TEXTS).withColumn("spans", F.lit("own"))
    first = secrets.scan_new_versions(versions, ledger).select("doc_id", "spans").collect()
    again = secrets.scan_new_versions(versions, ledger).select("doc_id", "spans").collect()
    assert sorted(first) == sorted(again)
    assert any(r.spans for r in first)
    more = documents(spark, [*SECRET_TEXTS, "secret = abcdefgh"])
    rows = {r.doc_id: r for r in secrets.scan_new_versions(more, ledger).collect()}
    assert [(s.start, s.end, s.kind) for s in rows[len(SECRET_TEXTS)].spans] == [(0, 17, "assign")]
    scanned = [spark.read.parquet(f"{ledger}/scanned/batch={i:012d}").select("blob_id").distinct().count() for i in range(3)]
    assert scanned == [len({t or "" for t in SECRET_TEXTS}), 0, 1]
    kept = jobs.mask_document_secrets(versions)
    assert kept.columns == versions.columns
    assert {r.spans for r in kept.collect()} == {"own"}


def test_trees_split_where_a_plain_search_does():
    rng = np.random.default_rng(3)
    for _ in range(20):
        x = rng.integers(0, 12, (80, 3)).astype(float)
        y = (x[:, rng.integers(3)] > rng.integers(2, 10)) ^ (rng.random(80) < 0.1)
        p = (y.sum() + 1) / (len(y) + 2)
        slope, curve = y - p, p * (1 - p)

        def gain(side):
            return sum(slope[m].sum() ** 2 / (curve * m.sum() + 1) for m in (side, ~side)) - slope.sum() ** 2 / (curve * 80 + 1)

        best = max(gain(x[:, j] <= c) for j in range(3) for c in range(12))
        tree = quality.train(x, y.astype(float), trees=1, depth=1)
        assert abs(gain(x[:, tree.feature[0, 0]] <= tree.threshold[0, 0]) - best) < 1e-9


def test_quality_trees_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = {r.doc_id: r.quality for r in read_table(spark, folder, "labels").collect()}
    held = [r for r in jobs.quality_scores(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert all(0 <= r.score <= 1 for r in held)
    assert np.mean([r.predicted == labels[r.doc_id] for r in held]) > 0.95
    assert len(quality.train(np.zeros((0, 12)), np.zeros(0)).predict(np.zeros((3, 12)))) == 3


def test_languages(spark, data_root, odd):
    folder = os.path.join(data_root, "sf0.01")
    declared = {r.doc_id: r.lang for r in read_table(spark, folder, "documents").collect()}
    found = jobs.document_languages(spark, folder).collect()
    assert np.mean([declared[r.doc_id] == r.language for r in found]) > 0.95
    assert np.mean([r.kept for r in found]) > 0.99
    kept = {r.doc_id for r in jobs.keep_known_languages(documents(spark, [*ODD_TEXTS, "1234 5678"])).collect()}
    assert not kept & {0, 1, 2, 4, len(ODD_TEXTS)}
    pages = [(i, f"h{i % 2}", "net", x) for i, x in enumerate(["de", "de", "en", None])]
    priors = language.host_priors(spark.createDataFrame(pages, "id int, host string, suffix string, declared string"), ("de", "en"))
    assert all(abs(sum(r.prior) - 1) < 1e-9 for r in priors.collect())


def test_languages_without_the_declared_one(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "sf0.01"), "documents")
    learned = docs.where("doc_id % 2 = 0").select(F.col("doc_id").alias("row_id"), "text", F.col("lang").alias("language"))
    model = language.fit(learned, jobs.LANGUAGES)
    others = docs.where("doc_id % 2 = 1 and length(text) > 100")
    nothing = F.lit(None).cast("string")
    found = language.identify(others, model, F.col("text"), nothing, nothing, nothing).select("lang", "language").collect()
    assert len(found) > 300
    assert np.mean([r.lang == r.language for r in found]) > 0.95


def test_page_languages_agree_with_their_markup(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = {r.page_id: r.language for r in jobs.page_languages(spark, folder).collect()}
    pages = read_table(spark, folder, "pages").collect()
    assert found.keys() == {p.page_id for p in pages}
    declared = {p.page_id: m[1].lower() for p in pages if (m := re.search("<html[^>]*lang=[\"']?([a-zA-Z]+)", p.html or ""))}
    known = [i for i, x in declared.items() if x in jobs.LANGUAGES and found[i] != language.UNKNOWN]
    assert np.mean([found[i] == declared[i] for i in known]) > 0.8


def test_token_counts_across_blocks(spark, tmp_path):
    rng = random.Random(8)
    texts = [*ODD_TEXTS, *(words(rng, rng.randint(0, 50)) for _ in range(60))]
    end = jobs.END_OF_TEXT
    table = documents(spark, texts)
    byte = tokenizer(jobs.BYTE_VOCABULARY)
    byte.encode_special_tokens = True
    expected = sorted(len(byte.encode(t or "", add_special_tokens=False).ids) for t in texts)
    for id_bytes in (2, 4):
        path = str(tmp_path / f"files-{id_bytes}")
        token_counts.write_token_files(table.repartition(3), path, jobs.vocabulary(jobs.BYTE_VOCABULARY), end, id_bytes)
        for block in (7, 1 << 18):
            rows = token_counts.count_tokens(spark, path, end, block, id_bytes).collect()
            assert sorted(r.n_tokens for r in rows) == expected and all(r.complete for r in rows)
    (tmp_path / "cut").mkdir()
    (tmp_path / "cut" / "a.bin").write_bytes(encoding.pack_ids([5, 6, end, end, 7, 8, 9]))
    rows = token_counts.count_tokens(spark, str(tmp_path / "cut"), end, 2, id_bytes=4).orderBy("position").collect()
    assert [(r.position, r.start, r.n_tokens, r.complete) for r in rows] == [(0, 0, 2, True), (1, 3, 0, True), (2, 4, 3, False)]


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [v.tolist() for v in rng.normal(size=(700, 8))]
    vectors[100:160] = [vectors[100]] * 60
    odd_ones = [None, [0.0] * 8, [1.0] * 7 + [float("nan")], [1.0] * 7 + [None], [float("inf")] + [1.0] * 7]
    rows = [*enumerate(vectors), *((1000 + 20 * i, v) for i, v in enumerate(odd_ones))]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0"), 5, shard_rows=200, query_rows=20).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    x = np.array(vectors)
    for q in range(0, 700, 20):
        scores = (x[q] * x).sum(1)
        assert found[q] == [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
    assert len(found) == 35


def test_of_equally_near_vectors_the_smallest_ids_stand(spark):
    rng = np.random.default_rng(5)
    # All differ, and all have the product 1 with the query.
    rows = [(0, [1.0, 0.0, 0.0]), *((i, [1.0, *map(float, rng.integers(-4000, 4000, 2) / 8)]) for i in range(1, 3000))]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>").repartition(3)
    for shard_rows in (10_000, 300):
        found = neighbours.nearest(table, table.where("vec_id = 0"), 20, shard_rows=shard_rows).orderBy("rank").collect()
        assert [r.vec_id for r in found] == list(range(1, 21))
    assert neighbours.nearest(table.limit(0), table.limit(0), 20).count() == 0


def test_likelihood_ratio_matches_plain_counts(spark):
    texts = ["good words here", "good words again", "bad junk $$$", None, "", "ab"]
    ratios = quality_rules.learn_ratios(documents(spark, texts), documents(spark, texts).where("doc_id < 2"))
    grams = [[t[i : i + 3] for i in range(len(t) - 2)] for t in (x or "" for x in texts)]
    trusted, every = Counter(sum(grams[:2], [])), Counter(sum(grams, []))
    size = len(ratios)
    got = documents(spark, texts).select("doc_id", quality_rules.likelihood_ratio(F.col("text"), ratios).alias("r")).collect()
    for r in got:
        each = [np.log((trusted[g] + 1) / (trusted.total() + size)) - np.log((every[g] + 1) / (every.total() + size)) for g in grams[r.doc_id]]
        assert r.r == pytest.approx(np.mean(each) if each else 0)


def test_likelihood_ratio_counts_every_trusted_document(spark):
    texts = spark.range(20_500).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    assert not quality_rules.learn_ratios(texts, texts).any()  # where all are trusted, no n-gram is likelier


def test_trusted_documents_are_joined_alike_at_every_size(spark, monkeypatch):
    """A small table of ids is not broadcast, so the shuffle grows in proportion to the texts."""
    plans = []

    def count(marked, keys):
        plans.append(marked._jdf.queryExecution().executedPlan().toString())
        return np.ones((keys, 4))

    monkeypatch.setattr(quality_rules, "count_grams", count)
    texts = documents(spark, ["a b c", "d e f"])
    quality_rules.learn_ratios(texts, texts.where("doc_id < 1"))
    assert "SortMergeJoin" in plans[0] and "BroadcastHashJoin" not in plans[0]


def test_quality_rule_facts_and_verdicts(spark, data_root):
    text = "a b c d e f\na b c d e f\n\n  \n x*y <b> a b c d e f"
    assert quality_rules.facts(text) == (20, 24, 3, 1, 18)
    assert quality_rules.facts("") == (0, 0, 0, 0, 0)
    rng = random.Random(9)
    for _ in range(200):
        w = [rng.choice([b"a", b"b"]) for _ in range(rng.randint(0, 14))]
        runs = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        covered = {i + j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(5)}
        assert quality_rules.repeated_words(w) == len(covered)
    folder = os.path.join(data_root, "sf0.01")
    labels = {r.doc_id: r for r in read_table(spark, folder, "labels").collect()}
    rows = [r for r in jobs.quality_rules_verdicts(spark, folder).collect() if r.doc_id in labels]
    assert np.mean([r.kept or r.base_failed for r in rows if labels[r.doc_id].quality]) == 1
    assert np.mean([r.kept for r in rows if not labels[r.doc_id].quality]) < 0.1


def test_pipeline_keeps_its_columns_and_good_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = read_table(spark, folder, "documents")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == docs.count()
    empty = read_table(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0


def test_one_of_each_group_stays_with_or_without_ids(spark):
    rows = [
        (None, "one two three four", "a"), (7, "one two three four", "b"), (9, "one two three four", "c"),
        (None, "alone in the whole table", "d"), (None, "also alone but without any number", "e"),
        (None, "twice here and no id at all", "f"), (None, "twice here and no id at all", "f"),
        (3, "repeated row of the table", "g"), (3, "repeated row of the table", "g"), (3, "same id but quite another text", "h"),
    ]
    kept = jobs.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, row string"))
    assert kept.columns == ["doc_id", "text", "row"]
    assert sorted(r.row for r in kept.collect()) == ["b", "d", "e", "f", "g", "h"]


def test_round_trip_job_hashes(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    word = tokenizer(jobs.WORD_VOCABULARY)
    texts = {r.doc_id: r.text or "" for r in read_table(spark, folder, "documents").collect()}
    for r in jobs.bpe_round_trip(spark, folder).where(F.col("doc_id") % 10 == 0).collect():
        expected = word.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(expected)
        assert r.ids_sha256 == hashlib.sha256(np.array(expected, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(word.decode(expected, skip_special_tokens=False).encode()).hexdigest()
