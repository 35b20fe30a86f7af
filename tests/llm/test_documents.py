"""Operators on documents against brute-force versions, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from string import ascii_lowercase

import numpy as np
import pytest
import regex
import tiktoken
import tiktoken.load
from pyspark.sql import functions as F

import corpus_pipeline
from riskloom.llm import bpe, languages, lines, near_duplicates, packing, pii, repeats

SCHEMA = "doc_id long, text string, place int, ids string"  # the last two clash with working names
LOWER = str.maketrans(lines.UPPER, lines.LOWER)
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def made_up_texts() -> list[tuple]:
    """Invented texts: copies, near copies, shared lines, odd characters, nulls and one long text."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(3, 120))) for _ in range(60)]
    texts = [t[:80] + "\n" + t[80:] for t in texts]
    near = texts[3].split(" ")
    near[len(near) // 2] = "changed"
    texts += [texts[0], texts[0], " ".join(near), "  A Shared Line of text\t\nown one", "a shared line OF text\nother", texts[4] + "\n" + texts[5], "x" * 5000,
              "", None, " ", "\n\n", "one two", "One TWO", "don't   stop 12²　é\U0001F600'll", "\x01\x02 null \x00", " ".join(texts[:20])]
    return [(i * 3 + 1, t, 7, "own") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_lines_stay_in_their_first_document_only(docs, rows, nothing):
    owner: dict[str, int] = {}
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            owner.setdefault(line.strip(lines.BLANKS).translate(LOWER), doc)
    got = {r.doc_id: r for r in lines.dedup_lines(docs, batches=3).collect()}
    assert len(got) == len(rows)
    for doc, text, *_ in rows:
        old = (text or "").split("\n")
        kept = [x for x in old if len(k := x.strip(lines.BLANKS).translate(LOWER)) < 10 or owner[k] == doc]
        assert (got[doc].text, got[doc].n_lines, got[doc].n_dropped) == ("\n".join(kept), len(old), len(old) - len(kept))
        assert got[doc].place == 7
    assert lines.dedup_lines(nothing).count() == 0


def test_full_levels_of_line_runs_are_merged(spark):
    runs = lines.LineRuns(spark, per_level=1)
    for k in range(4):
        new = runs.add(spark.range(k * 5, k * 5 + 10).select(F.col("id").alias("h1"), F.col("id").alias("h2"), F.lit(k).cast("long").alias("owner")))
        assert new.count() == (10 if k == 0 else 5)
    assert len(runs.levels) > 1 and all(len(level) <= 1 for level in runs.levels)
    runs.close()


def test_near_duplicates_equal_all_pairs(docs, rows, nothing, spark):
    def grams(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, group = {r[0]: grams(r[1]) for r in rows}, {r[0]: r[0] for r in rows}
    for _ in rows:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc: (r.n_shingles, r.component) for r in near_duplicates.similar_groups(docs).collect()}
    assert got == {d: (len(sets[d]), group[d]) for d in sets}
    assert sum(d != g for d, g in group.items()) >= 3
    twice = docs.union(docs).union(spark.createDataFrame([(None, "no id", 1, "x")], SCHEMA))
    assert near_duplicates.keep_one_of_each(twice).count() == 2 * len(set(group.values())) + 1
    assert near_duplicates.similar_groups(nothing).count() == 0


def test_near_duplicates_among_many_texts_of_one_template(spark):
    # Any two texts share 180 of 214 shingles (84 %); the two of each of 20 pairs share 183 of 211 (87 %).
    template = " ".join(f"common{k}" for k in range(184))
    own = [[f"own{i}_{k}" for k in range(17)] for i in range(1500)]
    for i in range(20):
        own[i + 750][:3] = own[i][:3]
    texts = spark.createDataFrame([(i, f"{template} {' '.join(w)}") for i, w in enumerate(own)], "doc_id long, text string")
    got = {r.doc: r.component for r in near_duplicates.similar_groups(texts).collect()}
    assert got == {i: i - 750 if 750 <= i < 770 else i for i in range(1500)}


def test_shared_counts_equal_intersections():
    rng = np.random.default_rng(4)
    sets = [np.unique(np.concatenate([np.arange(rng.integers(50)), rng.integers(100, 2000, 60)])).astype(np.uint64) for _ in range(80)]
    got = near_duplicates.shared_counts(sets)
    assert all(got[a, b] == len(np.intersect1d(sets[a], sets[b])) for a in range(80) for b in range(80) if a != b)


def test_repeated_bytes_equal_a_scan(docs, rows, nothing):
    seen: dict[bytes, int] = {}
    got = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert len(got) == len(rows)
    for doc, text, *_ in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw), dtype=bool)
        for i in range(len(raw) - 49):
            if seen.setdefault(raw[i:i + 50], doc) < doc:
                gone[i:i + 50] = True
        kept = bytes(np.frombuffer(raw, dtype=np.uint8)[~gone])
        assert (bytes(got[doc].kept), got[doc].n_bytes, got[doc].n_removed) == (kept, len(raw), int(gone.sum()))
        assert got[doc].n_spans == int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
    assert repeats.remove_repeats(nothing).count() == 0


def test_texts_of_one_id_are_cut_apart(spark):
    # Made up for the test: id 2 has two texts, and only one of them repeats what id 1 holds.
    shared, own = "".join(chr(33 + i) for i in range(80)), "".join(chr(120 - i) for i in range(80))
    docs = spark.createDataFrame([(1, shared), (2, "ab" + shared), (2, own), (2, own), (3, own + "c")], "doc_id long, text string")
    got = sorted((r.doc_id, bytes(r.kept).decode()) for r in repeats.remove_repeats(docs).collect())
    assert got == sorted([(1, shared), (2, "ab"), (2, own), (2, own), (3, "c")])


def test_bpe_equals_tiktoken_and_decodes_back(docs, rows, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=tiktoken.load.load_tiktoken_bpe(path), special_tokens={})
    got = {r.doc_id: r for r in bpe.decode_tokens(bpe.encode_texts(docs, path), path).collect()}
    for doc, text, *_ in rows:
        assert got[doc].tokens == known.encode_ordinary(text or "") and bytes(got[doc].decoded) == (text or "").encode()
    assert bpe.encode_texts(nothing, path).count() == 0


def test_pieces_follow_the_pattern():
    from riskloom.llm.pieces import split_pieces

    rng, signs = random.Random(2), ["'", "s", "t", "ll", " ", "\n", "é", "1", "²", "!", "'ve", "\U0001F600", "\x85", "x"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    found = split_pieces(texts)
    own = np.split(found.order, np.cumsum(found.per_text)[:-1])
    assert [[found.words[i] for i in o] for o in own] == [regex.findall(PATTERN, t) for t in texts]


def test_packing_is_gapless_whole_and_tight(docs, rows, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    got = packing.pack_documents(docs, path, size=64).collect()
    own = packing.tokenizer(path)
    for doc, text, *_ in rows:
        pieces = sorted((r for r in got if r.doc_id == doc), key=lambda r: r.piece)
        assert [i for r in pieces for i in r.ids] == own.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_TEXT]
        assert all(r.length == 64 for r in pieces[1:])
    sequences: dict[int, list] = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:] + [(sum(p[1] for p in parts), 0)], strict=True))
        assert sum(p[1] for p in parts) <= 64
    assert len(sequences) <= 1.05 * sum(r.length for r in got) / 64 + 1
    assert packing.pack_documents(nothing, path).count() == 0


def test_known_pieces_take_little_memory():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    texts = [" ".join(f"{a}{b}{c}{d}" for a in "abcdefgh" for b in "ijklmnop" for c in "qrstuvwx" for d in ascii_lowercase)]
    first = packing.token_ids(texts, path)  # fills the tables that all texts share
    del packing._known[path]
    tracemalloc.start()
    again = packing.token_ids(texts, path)
    kept = tracemalloc.take_snapshot().filter_traces([tracemalloc.Filter(True, "*")])
    tracemalloc.stop()
    assert again[0].tolist() == first[0].tolist() == packing.tokenizer(path).encode(texts[0], add_special_tokens=False).ids
    known = packing._known[path]
    assert len(known.numbers) == 8 ** 3 * 26
    assert sum(s.size for s in kept.statistics("filename")) < 100 * len(known.numbers) + again[0].nbytes + known.token_bytes.nbytes


def test_few_open_sequences_still_hold_everything():
    packer, used = packing.BestFit(10, 2, 0), {}
    for n in [6, 6, 6, 4, 3, 1, 10, 9, 1]:
        sequence, offset = packer.place(n)
        assert used.get(sequence, 0) == offset and offset + n <= 10
        used[sequence] = offset + n
    assert packer.count <= 2


def test_personal_data_is_found_and_replaced(spark, nothing):
    # All addresses and numbers are made up for this test.
    texts = ["mail a.b@c.example.org now", "ip 10.0.0.255 and 10.0.0.256", "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
             "call +49 (30) 1234567 é\U0001F600 x@y.example", None, "", "1 2" * 2000, "a@b" + ".c" * 3000]
    got = [r for r in pii.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()]
    assert [r.text for r in got[:6]] == ["mail [EMAIL] now", "ip [IP] and 10.0.0.256", "card [CARD], not 4111 1111 1111 1112", "call [PHONE] é\U0001F600 [EMAIL]", "", ""]
    assert [(s.start, s.end, s.kind) for s in got[3].spans] == [(5, 21, "phone"), (25, 36, "email")]
    assert pii.sanitise(nothing).count() == 0


def test_words_that_reveal_a_value_go_everywhere(spark):
    # Made-up mail: one nickname nearly always stands beside one address.
    texts = [f"word{k} zorblax me@home.example number{k}" for k in range(8)] + ["only zorblax here", "nothing to see here"]
    got = [r.text for r in pii.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()]
    assert got[0] == "word0  [EMAIL] number0" and got[8] == "only  here" and got[9] == texts[9]


def test_words_that_reveal_a_value_from_afar_go_too(spark):
    # Made-up reports: one name stands in the heading and the signature of the texts that hold one address.
    body = "the usual sentences that every report holds, whoever may have written them"
    texts = [f"Quixwell, part{k}\n{body}\nwrite to q.w@home.example\n{body}\nQuixwell" for k in range(3)] + [f"Nobody, part{k}\n{body}" for k in range(3)]
    got = [r.text for r in pii.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()]
    assert got[0] == f", part0\n{body}\n to [EMAIL]\n{body}\n" and got[3:] == texts[3:]


def test_an_address_that_all_texts_share_reveals_nothing(spark):
    # Made-up pages of one site with its contact address at the foot, alone and among pages of other sites.
    subjects = ["river", "mountain", "forest", "harbour", "castle", "garden"]
    site = [f"the {subjects[k % 6]} guide tells about walk{k % 4}\nhelp@site.example" for k in range(12)]
    for texts in (site, site + [f"other page number{k} about cooking" for k in range(40)]):
        got = [r.text for r in pii.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()]
        assert all(subjects[k % 6] in got[k] and f"walk{k % 4}" in got[k] and "[EMAIL]" in got[k] for k in range(12))
    assert [r.text for r in pii.sanitise(spark.createDataFrame(list(enumerate(site)), "doc_id long, text string")).orderBy("doc_id").collect()] == [
        t.replace("help@site.example", "[EMAIL]") for t in site]


def test_revealing_words_equal_counting_all_pairs(spark):
    # Made-up texts of few words and addresses, some of them twice.
    rng = random.Random(6)
    words, values = [f"word{c}" for c in "abcdefghijkl"], ["a@x.example", "b@x.example", "c@x.example"]
    texts = []
    for _ in range(150):
        own = rng.sample(values, rng.choice([0, 0, 1, 1, 2]))
        texts.append(" ".join(rng.sample(words[:6], 2) + [w for v in own for w in [v, *words[6 + 2 * values.index(v):][:rng.randint(0, 2)]]]))
    different = set(texts)
    removed = set()
    for w in words:
        with_word = {t for t in different if w in t.split()}
        for v in values:
            with_value = {t for t in different if v in t.split()}
            both = len(with_word & with_value)
            if both >= 2 and both >= 0.8 * len(with_word) and both >= 0.5 * len(with_value) and both / len(with_word) > len(with_value) / len(different):
                removed.add(w)
    assert 0 < len(removed) < len(words)
    for r in pii.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        want = " ".join("[EMAIL]" if "@" in w else "" if w in removed else w for w in texts[r.doc_id].split(" "))
        assert r.text == want


def test_languages_on_held_out_documents(spark, sf001, nothing):
    report = languages.language_report(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right, n = report.filter("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.97
    model = languages.fit_languages(spark.read.parquet(f"{sf001}/documents.parquet"))
    odd = languages.identify(spark.createDataFrame([(1, None), (2, "12 !?"), (3, "")], "doc_id long, text string"), model).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}
    assert languages.identify(nothing, model).count() == 0
    assert languages.fit_languages(nothing.withColumn("lang", F.lit("x"))).names == []


def test_documents_without_any_language_label_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !?", None), (3, None, None), (4, "слова", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 4}


def test_digest_of_lines_matches_python(spark, sf0001):
    row = lines.repeated_line_report(spark, sf0001).orderBy("doc_id").first()
    text = spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").first().text
    assert row.n_dropped == 0 and row.kept_sha256 == hashlib.sha256(text.encode()).hexdigest()
