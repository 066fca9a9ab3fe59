"""The columns that jobs derive from the operators' results, on stored tables made up for the test."""

import hashlib
import os
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from ridemart.llm import jobs

from .test_operators import TEXTS, prose

#: No line of these texts is shared by two documents, apart from the first two.
LINES = [["a line that both documents hold", "own words"], ["own too", "A LINE that both documents hold "], ["", ""], ["é" * 12]]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, text, "en", "ab"[k % 2], 1) for k, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, int(k % 4 > 0), 0) for k in range(len(TEXTS))], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_kept_lines_have_the_digest_of_their_text(spark, scratch):
    rows = [(k, "\n".join(lines)) for k, lines in enumerate(LINES)]
    spark.createDataFrame([*rows, (4, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {row.doc_id: (row.n_lines, row.n_dropped, row.kept_sha256) for row in jobs.deduplicated_lines(spark, scratch).collect()}
    kept = ["\n".join(LINES[0]), "own too", "\n", "é" * 12, ""]
    counts = [(2, 0), (2, 1), (2, 0), (1, 0), (1, 0)]
    assert found == {k: (*count, hashlib.sha256(text.encode()).hexdigest()) for k, (count, text) in enumerate(zip(counts, kept))}


def test_fingerprints_are_sixteen_digits(spark, folder):
    found = {row.doc_id: row for row in jobs.near_duplicate_documents(spark, folder).collect()}
    assert {len(row.fingerprint) for row in found.values()} == {16} and all(set(row.fingerprint) <= set("0123456789abcdef") for row in found.values())
    assert found[0].fingerprint == found[1].fingerprint == "0" * 16 and found[1].component_id == 0
    one = int(found[4].fingerprint, 16)  # a single word is its own shingle, so its hash is the fingerprint
    assert one == xxhash.xxh64_intdigest("one", 42)
    assert found[TEXTS.index(prose(1, 60)) + 1].component_id == TEXTS.index(prose(1, 60))


def test_token_jobs_agree_with_the_library(spark, folder):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.BYTE_TOKENIZER), encoding="utf-8") as file:
        library = Tokenizer.from_str(file.read())
    encoded = {row.doc_id: row for row in jobs.encoded_documents(spark, folder).collect()}
    stored = {row.doc_id: row for row in jobs.stored_token_ids(spark, folder).collect()}
    start = 0
    for k, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        raw, decoded = np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)
        assert tuple(encoded[k])[:4] == (k, len(ids), hashlib.sha256(raw).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
        assert (stored[k].start, stored[k].n_tokens, stored[k].ids_crc32) == (start, len(ids) + 1, zlib.crc32(raw + bytes(4)))
        start += len(ids) + 1


def test_predictions_follow_scores_and_a_third_is_held_out(spark, folder):
    found = jobs.document_quality(spark, folder).collect()
    assert {row.doc_id: row.held_out for row in found} == {k: zlib.crc32(str(k).encode()) % 3 == 1 for k in range(len(TEXTS))}
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in found)


def test_the_mixture_names_the_shards_of_taken_words(spark, folder):
    found = jobs.source_mixture(spark, folder).collect()
    assert len(found) == len(TEXTS) and any(row.taken for row in found)
    assert all(bool(row.shards) == bool(row.taken) and list(row.shards or []) == sorted(set(row.shards or [])) for row in found)
