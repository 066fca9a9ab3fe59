"""Each corpus operator against a brute-force version on small rows made up for the test."""

import base64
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

from ridemart.llm import contamination, huffman, licenses, line_dedup, mixture, near_duplicates, quality, token_counts, token_files, top_scores, warc
from ridemart.llm.common import join_counted
from ridemart.llm.components import components
from ridemart.session import new_run_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_tokens string, component string, place string, size string"
WORDS = "ride dock bike lane hub rain fast slow tyre bell Ärger étage 3 17 don't <|endoftext|> \n \t . ## ,".split(" ")


def prose(seed, size):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ing", "er"]) for _ in range(size))


TEXTS = [None, "", " ", "\n\n", "one", "The shared first line of all\nown line here", " the SHARED first line of all \nother", prose(1, 60), prose(1, 60),
         prose(2, 3000), prose(3, 400), prose(3, 399) + " end", "Σ ΑΣ  double   space \x1c x", "Released under the MIT License. general public license",
         "x" * 5000, "MIT License\nApache  license, Apache License"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "en", [None, "b", "a"][k % 3], None, "t", "c", "p", "s") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[8]], SCHEMA).repartition(3)


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def tokenizer(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def test_token_counts_equal_the_library(docs):
    content = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_str(content)
    found = token_counts.count_tokens(docs, content, limit=100).collect()
    assert len(found) == len(TEXTS) + 1
    for row in found:
        text = TEXTS[row.doc_id] or ""
        size = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), size, size > 100)


def test_token_files_round_trip(spark, docs):
    content = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_str(content)
    path = token_files.write_token_files(docs, new_run_folder(spark, "test"), content)
    found = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert [row.doc_id for row in found] == sorted([*range(len(TEXTS)), 8])
    start = 0
    for row in found:
        ids = np.array([*library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert (row.start, row.n_tokens, row.ids_crc32, bytes(row.ids)) == (start, len(ids) // 4, zlib.crc32(ids), ids)
        start += row.n_tokens


@pytest.mark.parametrize("counts", [[5], [1, 1], [1] * 300, [2**k for k in range(40)]])
def test_codes_are_limited_and_decode(counts):
    ids = np.arange(len(counts)) * 3
    code = huffman.Code(ids, huffman.code_lengths(np.array(counts), 12))
    assert code.limit <= 12 and sum(2.0 ** -code.lengths) <= 1
    drawn = np.random.default_rng(1).choice(ids, 3000)
    stream, offsets = huffman.encode(drawn, huffman.encoding_table(code))
    assert (huffman.decode(stream, offsets, len(drawn), huffman.decoding_table(code)) == drawn).all()


def test_lines_stay_in_the_first_document(docs):
    def key(line):
        return lower(line).strip(" \t\n\v\f\r")

    holders = defaultdict(set)
    for doc_id, text in enumerate(TEXTS):
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    found = line_dedup.drop_repeated_lines(docs).collect()
    assert len(found) == len(TEXTS) + 1 and any(row.n_dropped for row in found)
    for row in found:
        lines = (TEXTS[row.doc_id] or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or min(holders[key(line)]) == row.doc_id]
        assert (row.n_lines, row.n_dropped, row.text) == (len(lines), len(lines) - len(kept), "\n".join(kept))


def test_rows_of_frequent_keys_are_joined_too(spark):
    rows = spark.createDataFrame([(k % 7 if k % 2 else 0, k) for k in range(90)] + [(None, 1), (50, 2)], "key long, value long")
    lookup = rows.where("key < 50").groupBy("key").agg(F.count("*").alias("n"), F.max("value").alias("top"))
    found = [join_counted(rows, lookup, "key", together).select("key", "value", "n", "top") for together in (0, 10, 1000)]
    assert len({tuple(sorted(map(tuple, frame.collect()))) for frame in found}) == 1 and found[1].count() == 90


def test_groups_follow_linked_fingerprints(spark):
    rng = random.Random(5)
    base = prose(7, 300).split(" ")
    texts = [None, "", *TEXTS]
    for k in range(120):  # a chain of near copies, each a few words further from the first
        base[rng.randrange(len(base))] = f"w{k}"
        texts.append(" ".join(base))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    prints = np.array([row.fingerprint for row in found]).view(np.uint64)
    ids = np.array([row.doc_id for row in found])
    group = ids.copy()
    for _ in found:
        group = np.array([group[np.bitwise_count(prints ^ own) <= 4].min() for own in prints])
    assert (group == np.array([row.component_id for row in found])).all()
    assert len(set(group)) < len(set(prints.tolist()))


def test_fingerprints_take_the_majority_of_shingle_hashes(docs):
    """Bit by bit, from the documented hash of every shingle."""
    found = near_duplicates.fingerprints(docs).collect()
    assert len(found) == len(TEXTS) + 1
    for row in found:
        words = [word for word in re.split("[ \t-\r]+", lower(TEXTS[row.doc_id])) if word]
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
        bits = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert row.fingerprint % 2**64 == bits


def test_more_segments_find_the_same_groups(spark):
    rng = random.Random(6)
    prints = [rng.getrandbits(64) for _ in range(200)]
    prints += [own ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for own in prints for _ in range(4)]
    frame = spark.createDataFrame([(own - (own >> 63 << 64),) for own in prints], "fingerprint long")
    groups = [sorted(map(tuple, components(near_duplicates.fingerprint_links(frame, 4, segments)).collect())) for segments in (5, 6, 7)]
    assert groups[0] and groups[0] == groups[1] == groups[2]
    assert [near_duplicates.segments_for(n, 4) for n in (0, 10**6, 10**9)] == [6, 6, 7]


def test_a_bucket_may_span_many_batches(spark):
    """All fingerprints agree in most segments, so that buckets are longer than a batch."""
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        found = components(near_duplicates.fingerprint_links(spark.range(300).toDF("fingerprint"), 4)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert {tuple(row) for row in found} == {(k, 0) for k in range(300)}


def test_large_buckets_stay_connected_with_few_links():
    prints = np.unique(np.random.default_rng(2).integers(0, 2**12, 900, np.uint64))
    a, b = near_duplicates.search_bucket(prints, 4)
    assert len(a) == len(prints) - 1 and (np.bitwise_count(a ^ b) <= 4).all() and {*a.tolist(), *b.tolist()} == {*prints.tolist()}


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3)]
    found = {row.node: row.component for row in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(61)} | {k: 100 for k in range(100, 140)}


def test_benchmark_items_are_found_in_place(spark):
    items = [(1, " ".join(f"q{k}" for k in range(30))), (2, "tiny item"), (3, None), (4, ""), (5, " ".join(f"z{k}" for k in range(20)))]
    item = items[0][1].split(" ")
    near = [*item[:29], "other"]
    texts = [None, "", "x y " + items[0][1].upper() + "!", "a, Tiny item. b", " ".join(["f"] * 50 + near), " ".join(item[:12] + ["f"] * 20 + item[12:]), prose(4, 500)]
    found = contamination.contaminated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {(2, 1, 2), (3, 2, 1), (4, 1, 49)}  # the window one word earlier shares as much
    assert {r.doc_id: round(r.similarity, 3) for r in found} == {2: 1.0, 3: 1.0, 4: round(25 / 27, 3)}


def test_leaks_equal_those_of_comparing_every_window(spark):
    """Items with repeated words, planted with more and more words replaced, against all windows of every text."""
    def counted(words):
        width = min(5, len(words))
        return Counter(tuple(words[k:k + width]) for k in range(len(words) - width + 1))

    rng = random.Random(8)
    items = {k: [rng.choice("abcdefgh") + str(rng.randrange(3)) for _ in range(size)] for k, size in enumerate([4, 12, 30, 30, 60])}
    texts = []
    for k in range(90):
        own = list(items[k % 5])
        for _ in range(k // 5 % 6):
            own[rng.randrange(len(own))] = "other"
        around = [rng.choice("abcdefgh") + str(rng.randrange(3)) for _ in range(rng.randrange(40))]
        at = rng.randrange(len(around) + 1)
        texts.append(around[:at] + own * (1 + k % 2) + around[at:])
    wanted = {}
    for doc, words in enumerate(texts):
        for item, own in items.items():
            sought, size = counted(own), min(len(own), len(words))
            best = max((sum((counted(words[at:at + size]) & sought).values()) / sum((counted(words[at:at + size]) | sought).values()), -at)
                       for at in range(len(words) - size + 1))
            if best[0] >= 0.8:
                wanted[doc, item] = (round(best[0], 9), -best[1], size)
    found = contamination.contaminated(spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(texts)], "doc_id long, text string"),
                                       spark.createDataFrame([(k, " ".join(words)) for k, words in items.items()], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): (round(r.similarity, 9), r.first_word, r.n_words) for r in found} == wanted
    assert len({similarity for similarity, _, _ in wanted.values()}) > 3


def test_documents_shorter_than_an_item_are_compared_as_a_whole(spark):
    item = [f"q{k}" for k in range(50)]
    texts = [item[:49], item[1:], item[:30], item[:48] + ["other"], item, item[:3]]
    found = contamination.contaminated(spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string"),
                                       spark.createDataFrame([(1, " ".join(item)), (2, "q0 q1 q2 q3")], "item_id long, text string")).where("item_id = 1").collect()
    assert {(r.doc_id, round(r.similarity, 3), r.first_word, r.n_words) for r in found} == {
        (0, round(45 / 46, 3), 0, 49), (1, round(45 / 46, 3), 0, 49), (3, round(44 / 47, 3), 0, 49), (4, 1.0, 0, 50)}


def test_top_scores_are_exact(spark, monkeypatch):
    monkeypatch.setattr(top_scores, "BLOCK_ROWS", 60)  # several blocks and lanes
    rng = np.random.default_rng(3)
    rows = [(k, [float(x) for x in rng.normal(size=9 - k % 2)]) for k in range(300)] + [(400, None), (401, [1.0, None]), (402, [float("nan")]), (403, []), (7, [9.0])]
    rows += [(500 + k, rows[3][1]) for k in range(8)]  # ties
    rows += [(600 + k, rows[100][1]) for k in range(120)]  # copies of a query, queries among them
    found = {tuple(row) for row in top_scores.top_scores(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("id") % 50 == 0).collect()}
    whole = defaultdict(list)
    for k, v in rows:
        if v is not None and None not in v and np.isfinite(v).all():
            whole[k].append([int(x) for x in np.floor(256 * np.array(v, np.float32).astype(float))])
    vectors = {k: np.pad(min(own), (0, 9 - len(min(own)))).astype(int) for k, own in whole.items()}
    wanted = set()
    for q in (k for k in vectors if k % 50 == 0):
        best = sorted((-int(vectors[q] @ v), k) for k, v in vectors.items() if k != q)[:5]
        wanted |= {(q, rank, k, -score) for rank, (score, k) in enumerate(best, 1)}
    assert found == wanted


def test_mixture_meets_targets(spark, docs):
    rows = [(k, " ".join(["w"] * (k % 90)), "en", ["a", "b", "c", "d", None][k % 5 if k % 7 else 0], 1) for k in range(4000)]
    many = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = mixture.mixture(many).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for row in found:
        assert row.size == row.doc_id % 90 and 0 <= row.taken <= 3 * row.size
        sizes[row.source] += row.size
        taken[row.source] += row.taken
        target[row.source] = row.target
    names, total = ["a", "b", "c", "d", None], sum(sizes.values())
    weights, wanted, open_ = dict(zip(names, [5, 2, 1, 5, 2])), {}, set(names)
    while full := {s for s in open_ if (total - sum(wanted.values())) * weights[s] / sum(weights[o] for o in open_) > 3 * sizes[s]}:
        wanted |= {s: 3 * sizes[s] for s in full}
        open_ -= full
    rest = total - sum(wanted.values())
    wanted |= {s: rest * weights[s] / sum(weights[o] for o in open_) for s in open_}
    assert target == pytest.approx(wanted) and taken == pytest.approx(wanted, rel=0.03)
    again = {row.doc_id: row.n_chars for row in mixture.mixed_documents(many).collect()}
    assert {row.doc_id for row in found if row.taken} == set(again)
    assert len(mixture.mixture(docs).collect()) == len(TEXTS) + 1


def test_small_sources_come_near_their_targets(spark):
    sizes = {"a": 20, "b": 100, "c": 100, "d": 300, "e": 100, "f": 37, "g": 9000}
    rows = [(k, source, " ".join(["w"] * 10)) for source, n in sizes.items() for k in range(n // 10)]
    mixed = mixture.mixture(spark.createDataFrame(rows, "doc_id long, source string, text string")).cache()
    for row in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect():
        assert abs(row.taken - row.target) <= max(0.1 * row.target, 1), row


def test_every_shard_takes_blocks_of_all_sources(spark, monkeypatch):
    """The shards' counts add up to what is taken, and spread as random draws do."""
    monkeypatch.setattr(mixture, "SHARD_BLOCKS", 200)
    rows = [(k, "ab"[k % 2], " ".join(["w"] * 640)) for k in range(400)]
    mixed = mixture.mixture(spark.createDataFrame(rows, "doc_id long, source string, text string")).cache()
    counts = {(row.shard, row.source): (row.n, row.words) for row in mixture.mixed_shards(mixed).groupBy("shard", "source").agg(
        F.count("*").alias("n"), F.sum("words").alias("words")).collect()}
    taken = {row.source: row.taken for row in mixed.groupBy("source").agg(F.sum("taken").alias("taken")).collect()}
    assert {source: sum(words for (_, other), (_, words) in counts.items() if other == source) for source in "ab"} == taken
    assert {shard for shard, _ in counts} == set(range(10))
    for source in "ab":
        own = [counts[shard, source][0] for shard in range(10)]
        mean = sum(own) / 10
        assert len(set(own)) > 1 and all(abs(n - mean) < 5 * mean ** 0.5 for n in own)


def test_licence_phrases_are_counted_in_place(docs):
    found = licenses.scan_licenses(docs).collect()
    assert len(found) == len(TEXTS) + 1
    for row in found:
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(TEXTS[row.doc_id]))
        at = {(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()}
        places = [k for k, _ in at]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in at})))
        assert 0 <= row.score <= 1
    assert {row.labels for row in found if row.doc_id == 13} == {"gpl,mit,mit-notice"}


def test_notices_keep_their_label_with_a_replaced_word(spark):
    mit, bsd = (next(text for text, label in licenses.NOTICES.items() if text.startswith(start)) for start in ("permission", "redistribution"))
    texts = {mit.replace("charge", "cost"): "mit-notice", bsd.replace("binary", "compiled"): "bsd", bsd.replace("and use in source", "or sale of all"): "",
             "licensed under the apache license version 1 1": "apache", "licensed under cc by sa 4 0": "cc-by-sa-4.0", mit: "mit-notice"}
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {row.doc_id: row.labels for row in found} == dict(enumerate(texts.values()))
    assert {row.doc_id: round(row.score, 3) for row in found if row.doc_id in (0, 1, 5)} == {0: round(12 / 13, 3), 1: round(10 / 11, 3), 5: 1.0}


def test_whole_licence_texts_are_told_from_sentences(spark):
    texts = {k: f"Copyright someone. {text} And more." for k, text in enumerate(licenses.TEXTS.values())}
    found = {row.doc_id: row for row in licenses.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    for k, label in enumerate(licenses.TEXTS):
        assert label in found[k].labels.split(",") and found[k].score == 1.0
        assert not set(found[k].labels.split(",")) & (set(licenses.TEXTS) - {label})


def test_templates_may_be_given_as_a_table(spark, monkeypatch):
    own = [("Shared by the Harbour Archive, all uses welcome.", "harbour", False), ("Harbour Licence", "hl", True), ("harbour  licence", "hl", True), ("short", "no", True),
           (None, "no", True), ("a NULL label is never found", None, False)]
    templates = spark.createDataFrame(own, "template string, label string, is_phrase boolean")
    texts = ["The harbour licence: shared by the HARBOUR archive, all uses welcome", "MIT License short", None, "a null label is never found"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for most in (licenses.RUNS_TO_SEND, 0):  # sent to every task, or joined by shuffles
        monkeypatch.setattr(licenses, "RUNS_TO_SEND", most)
        found = {row.doc_id: (row.n_base, row.first_word, row.base_labels, row.labels) for row in licenses.scan_licenses(docs, templates).collect()}
        assert found == {0: (1, 1, "hl", "harbour,hl"), 1: (0, None, "", ""), 2: (0, None, "", ""), 3: (0, None, "", "")}


def test_archives_hold_a_limited_number_of_pages(spark):
    pages = spark.createDataFrame([(k, "http://a/", f"page {k % 40}") for k in range(50)], "page_id long, url string, html string").coalesce(1)
    found = warc.archive_pages(pages, new_run_folder(spark, "test"), pages_per_archive=7)
    assert found.count() == 50 and found.select("page_id").distinct().count() == 50
    assert spark.read.format("binaryFile").load(found.inputFiles()[0].rsplit("/", 2)[0] + "/streams").where("length > 0").count() >= 8


def test_archives_return_every_page(spark):
    html = [None, "", "<p>é</p>\r\n\r\n", "<p>é</p>\r\n\r\n", "x" * 17_000_000, "<p>a</p>", ""]
    pages = spark.createDataFrame([(k, "http://a/\r\nX: 1", text) for k, text in enumerate(html)], "page_id long, url string, html string")
    path = new_run_folder(spark, "test")
    found = {row.page_id: row for row in warc.archive_pages(pages, path).collect()}
    newest = {text or "": k for k, text in enumerate(html)}
    for k, text in enumerate(html):
        payload, last = (text or "").encode(), newest[text or ""]
        assert tuple(found[k])[4:] == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                                       "response" if last == k else "revisit", None if last == k else last)
    content = {row.path: bytes(row.content) for row in spark.read.format("binaryFile").load(f"{path}/records").collect()}
    for k, row in found.items():  # the index leads to each record without reading what is before it
        record = zlib.decompress(content[row.archive][row.start:row.start + row.length], 31)
        assert f"<urn:page:{k}>".encode() in record[:200]


def test_quality_holds_on_labels_never_seen(spark):
    rng = random.Random(9)
    rows = []
    for k in range(900):
        words = [rng.choice(["ride", "dock", "lane", "bell", "hub"]) + rng.choice(["s", "ing", "er", ""]) for _ in range(rng.randrange(20, 200))]
        rows.append((k, " ".join(w + "###" if k % 4 == 0 else w for w in words)))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(900)] + [(900, None)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels)).withColumn("held_out", quality.held_out(F.col("doc_id"))).collect()
    unseen = [row for row in scored if row.held_out and row.doc_id < 900]
    assert len(scored) == 902 and all(0 <= row.quality_score <= 1 for row in scored)
    assert sum((row.quality_score >= 0.5) == (row.doc_id % 4 > 0) for row in unseen) > 0.97 * len(unseen)


def test_quality_keeps_the_share_of_good_labels_in_small_samples(spark):
    docs = spark.createDataFrame([(k, prose(k, 40)) for k in range(1500)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 10 > 0)) for k in range(1500)], "doc_id long, quality int")  # the texts don't tell
    scores = [row.quality_score for row in quality.score_quality(docs, quality.fit_quality(docs, labels, texts_per_class=60)).collect()]
    assert sum(scores) / len(scores) == pytest.approx(0.9, abs=0.05) and sum(score >= 0.5 for score in scores) > 0.95 * len(scores)


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("false")
    empty = spark.createDataFrame([], "page_id long, url string, html string, item_id long, text string, vec_id long, embedding array<float>, doc_id long, quality int")
    results = [
        token_counts.count_tokens(none, tokenizer("word_bpe_49k.json")), line_dedup.drop_repeated_lines(none), near_duplicates.near_duplicate_groups(none),
        contamination.contaminated(none, empty), contamination.contaminated(docs, empty), top_scores.top_scores(empty, F.col("id") % 50 == 0), mixture.mixture(none),
        mixture.mixed_documents(none), licenses.scan_licenses(none), quality.score_quality(none, quality.fit_quality(none, empty)),
        warc.archive_pages(empty, new_run_folder(spark, "test")),
        token_files.read_token_files(spark, token_files.write_token_files(none, new_run_folder(spark, "test"), tokenizer("byte_bpe_50k.json"))),
    ]
    assert [result.count() for result in results] == [0] * len(results)
    assert {row.quality_score for row in quality.score_quality(docs, quality.fit_quality(docs, empty)).collect()} == {0.5}
