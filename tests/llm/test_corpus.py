"""Corpus operators against brute force and round trips, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import io
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm import archives, extraction, language, near_duplicates, packing, quality, rules
from tarmac.llm import sharding, templates, token_files
from tarmac.llm.tokens import default_tokenizer

WORDS = "the river runs past a small town where people build boats from old oak and pine every spring".split()


def sentence(seed: int, count: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join(f"{WORDS[k]}{draw.integers(50)}" for k in draw.integers(0, len(WORDS), count))


LONG = sentence(1, 5000)
TEXTS = [None, "", " \n\t", "one", LONG, LONG, sentence(2, 90), sentence(2, 90) + " extra", sentence(3, 60),
         "  two  spaces\n\n’s café 漢字 <|endoftext|> it's<|endoftext|><|endoftext|>'ll", "x" * 3000, *[sentence(k, 40 + k) for k in range(20, 50)]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "extra") for k, t in enumerate(TEXTS)] + [(None, "no id here", None), (3, "one", "extra")]
    return spark.createDataFrame(rows, "doc_id long, text string, size string")


@pytest.fixture(scope="module")
def ids():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_token_files_return_every_id_in_order(docs, ids):
    found = token_files.read_token_files(token_files.write_token_files(docs, default_tokenizer(), 2)).collect()
    found.sort(key=lambda r: r.start)
    at = 0
    for r in found:
        assert r.start == at
        at += len(r.ids) // 4
        if r.doc_id is not None:
            assert np.frombuffer(r.ids, "<u4").tolist() == ids[r.doc_id] + [2]
    assert [r.doc_id for r in found] == [None, *sorted([*range(len(TEXTS)), 3])]


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31])
def test_packed_ids_round_trip(bits):
    values = np.random.default_rng(bits).integers(0, 1 << bits, 1000).astype(np.uint32)
    assert (token_files.unpack_ids(token_files.pack_ids(values, bits), bits, 1000) == values).all()


def test_packing_places_each_id_once(docs, ids):
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs.where("doc_id is not null and doc_id != 3"), default_tokenizer(), 1, 2048).collect():
        own = ids[r.doc_id] + [1]
        assert np.frombuffer(r.ids, "<u4").tolist() == own[r.start:r.start + r.length]
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.length))
    for parts, most in [*((p, 2048) for p in sequences.values()), *((p, len(ids[d]) + 1) for d, p in pieces.items())]:
        end = 0
        for start, length in sorted(parts):
            assert start == end
            end += length
        assert end <= most
    assert all(sum(n for _, n in p) == len(ids[d]) + 1 for d, p in pieces.items())


def test_shards_are_even_and_slots_gapless(docs):
    found = sharding.assign_shards(docs, 2).collect()
    assert len(found) == len(TEXTS) + 2
    for shard in {r.shard for r in found}:
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))
    assert {r.text_crc32 for r in found if r.doc_id == 4} == {zlib.crc32(LONG.encode())}


def test_rules_measure_as_defined():
    for text in ["a b c a b c", "x\nx\n\n \nx # y", "", "one two", LONG]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:]))
        again = {k + s for k, r in enumerate(zip(words, words[1:], words[2:])) if runs[r] > 1 for s in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        assert rules.measure(text) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
                                       len(lines) - len(set(lines)), len(lines), len(again))


def test_ablation_counts_what_a_rule_removes_alone(docs):
    found = {r.rule: (r.failed, r.failed_alone) for r in rules.ablations(rules.rule_ledger(docs), "v1").collect()}
    short = sum(len((t or "").split()) < 50 for t in TEXTS) + 2
    assert found["few_words"][0] == short and found["many_symbols"][1] == 0


def test_near_duplicates_match_brute_force(docs):
    found = {r.document.doc_id: r["first"]["doc_id"] for r in near_duplicates.find_groups(docs, 4).collect()}
    sets = {k: set(near_duplicates.shingles(t, 4).tolist()) for k, t in enumerate(TEXTS)}
    for k, own in sets.items():
        near = [j for j, s in sets.items() if own and 100 * len(own & s) >= 80 * len(own | s)]
        assert found[k] == min(near, default=k)


def test_copies_with_ever_more_changes_match_brute_force(spark):
    draw, texts = np.random.default_rng(7), []
    for k in range(120):  # copies of one text, some of them copied again with further changes
        words = (texts[draw.integers(len(texts))] if k % 3 == 2 else sentence(2, 150)).split()
        for at in draw.integers(0, 150, draw.integers(0, 9)):
            words[at] = f"new{draw.integers(1000)}"
        texts.append(" ".join(words))
    sets = [set(near_duplicates.shingles(t, 4).tolist()) for t in texts]
    first = list(range(len(texts)))
    for _ in texts:
        first = [min(first[j] for j, s in enumerate(sets) if 100 * len(own & s) >= 80 * len(own | s)) for own in sets]
    found = near_duplicates.find_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4)
    assert {r.document.doc_id: r["first"]["doc_id"] for r in found.collect()} == dict(enumerate(first))
    assert len(set(first)) > 5


def test_archives_return_payloads_and_revisits(spark):
    page = "<p>é" + "x" * 2000
    rows = [(1, "http://a.org/x y", page), (2, "http://a.org/", page), (3, None, "short"), (4, "u", "short"),
            (5, "http://[bad", None)]
    pages = archives.mark_revisits(spark.createDataFrame(rows, "page_id long, url string, html string"), 1000)
    found = {r.page_id: r for r in archives.read_archives(archives.write_archives(pages)).collect()}
    for page_id, _, html in rows:
        assert found[page_id].payload_digest == hashlib.sha1((html or "").encode()).hexdigest()
        assert found[page_id].payload_bytes == len((html or "").encode())
    assert [found[k].refers_to for k in range(1, 6)] == [2, None, None, None, None]


def test_zip_directory_in_64_bit_form(monkeypatch):
    import zipfile

    import pyarrow as pa

    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as package:
        for name in ("a", "b", "c"):
            package.writestr(name, name * 5)
    file = pa.BufferReader(data.getvalue())
    assert {n: file.read_at(size, at) for n, (at, size) in archives.zip_members(file).items()} == {
        "a": b"aaaaa", "b": b"bbbbb", "c": b"ccccc"}


def test_main_text_without_template(spark):
    def page(k: int) -> str:
        return (f"<body><nav>Home</nav><div>Call us today</div><div id=x><h1>Title {k}</h1><p>Body &amp; text {k} "
                f"of\n some length<br>goes on</div><div class='ad'>Buy {k}</div><footer>End</footer>")

    rows = [(k, f"http://a.org/{k}", page(k)) for k in range(5)] + [(9, None, None)]
    found = {r.page_id: r.text for r in extraction.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {9: ""} | {k: f"Title {k}\n\nBody & text {k} of some length goes on" for k in range(5)}


def test_class_names_that_only_sound_like_page_furniture():
    text = lambda html: extraction.page_lines(html)[0]
    assert text('<div class="layout has-sidebar"><p>Body</p><div class="sidebar">x</div></div>') == ["Body"]
    assert text('<div class="article-header"><h1>Title</h1></div><div class="site-header">x</div><p>Body</p>') == ["Title", "Body"]
    assert text('<article><p class="share-price">12 euros</p><p class="ad">x</p><div class="share-buttons">x</div></article>') == ["12 euros"]
    assert text('<article>Body</article><article class="comment">x</article><section id="comments"><p>x</p></section>') == ["Body"]
    assert text('<aside><article>x</article><article>x</article></aside><article>Body</article>') == ["Body"]
    assert text('<div class="menu"><p>never closed<article>Body</article>') == ["Body"]


def test_main_text_loses_shared_lines_inside_the_article_and_copies_keep_theirs(spark):
    own = {k: f"Story {min(k, 6)} {sentence(min(k, 6), 30)}" for k in range(12)}  # pages 6 to 11 are copies
    rows = [(k, f"http://a.org/{k:02}", f"<article><p>Read our new terms</p><p>{own[k]}</p><p>Call us</p></article>")
            for k in own]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)  # copies go on over several slices
    for parts in (1, 5, 12):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        found = extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
        assert {r.page_id: r.text for r in found.collect()} == own
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_sentences_that_some_articles_share_stay(spark):
    own = {k: [sentence(k, 20)] + ["As everyone knows"] * (k in (2, 3, 4)) + [sentence(k + 50, 9)] for k in range(9)}
    own |= {k: [sentence(k, 20), "As everyone knows"] for k in (20, 21)}  # a host with two pages only
    rows = [(k, f"http://{'ab'[k >= 20]}.org/{k}", "<article>" + "".join(
        f"<p>{line}</p>" for line in lines + ["Read our terms"] * (k < 20)) + "</article>") for k, lines in own.items()]
    found = extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {k: "\n\n".join(lines) for k, lines in own.items()}


def test_questions_with_other_numbers_and_names(spark):
    item = "If Anna has 12 apples and gives 5 of them to Ben how many apples does Anna have then"
    other = item.replace("12", "30").replace("Anna", "Maria")
    mixed = other.replace("does Maria", "does Peter")
    rows = [(1, f"So {item}"), (2, f"intro words {other} end"), (3, mixed), (4, None), (5, sentence(5, 80))]
    found = templates.find_questions(spark.createDataFrame(rows, "doc_id long, text string"),
                                     spark.createDataFrame([(7, item), (8, None)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.reworded) for r in found.collect()} == {(1, 7, False), (2, 7, True)}


def test_questions_with_a_changed_name_or_numbers_that_merge_or_part(spark):
    items = ["Tom picks 5 red apples and then 3 green apples so how many apples does he have now",
             "Each of 4 boys eats 4 small plums while Anna waits so how many plums did they all eat",
             "Then Anna walks to school with Ben and on the way back home Anna buys bread for her mother"]
    texts = [items[0].replace("5", "4").replace("3", "4"), items[1].replace("4 small", "6 small"),
             items[2].replace("home Anna", "home Maria")]
    found = templates.find_questions(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                     spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.reworded) for r in found.collect()} == {(k, k, True) for k in range(3)}


def test_short_questions_are_found_verbatim(spark):
    items = ["How many legs has a spider?", "Anna Ben Carla 3 Dora Emil 5 Fritz Gina 7 Hans", " "]
    texts = [f"He asked: {items[0]} Eight.", f"of {items[1]} and", "How many legs has a beetle", items[1].replace("Emil", "Otto")]
    found = templates.find_questions(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                     spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.reworded) for r in found.collect()} == {(0, 0, False), (1, 1, False)}


def test_language_of_held_out_documents(spark, mid_dir):
    docs = spark.read.parquet(os.path.join(mid_dir, "documents.parquet"))
    predict = language.language_of(spark, language.learn_languages(docs.where("doc_id % 4 != 2")))
    held = docs.where("doc_id % 4 = 2").select("lang", predict("text").alias("found"))
    assert held.where("lang != found.lang").count() <= 0.02 * held.count()
    odd = spark.createDataFrame([(None,), ("123 !",)], "text string").select(predict("text").alias("f"))
    assert {tuple(r.f) for r in odd.collect()} == {("und", 0.0)}


def test_more_languages_than_a_mask_has_bits(spark):
    def text(k: int) -> str:  # made-up languages, each with letters of its own
        return " ".join("".join(chr(0x4E00 + 8 * k + (j * i) % 7) for i in range(5)) for j in range(1, 7))

    docs = spark.createDataFrame([(k, text(k // 2), f"l{k // 2}") for k in range(140)], "doc_id long, text string, lang string")
    predict = language.language_of(spark, language.learn_languages(docs))
    assert docs.where(predict("text")["lang"] != F.col("lang")).count() == 0


def test_pipeline_removes_languages_that_no_document_teaches(spark, mid_dir):
    docs = spark.read.parquet(os.path.join(mid_dir, "documents.parquet")).where("lang is not null and text is not null")
    docs = docs.withColumn("own", F.col("lang")).withColumn("lang", F.expr("if(lang = 'es' or doc_id % 4 = 2, null, lang)"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, mid_dir)
    counts = [{r.own: r["count"] for r in d.where("lang is null").groupBy("own").count().collect()} for d in (docs, kept)]
    assert counts[1].pop("es", 0) <= 0.02 * counts[0].pop("es")
    assert sum(counts[1].values()) >= 0.99 * sum(counts[0].values())


def test_quality_agrees_with_labels_it_never_saw(spark, mid_dir):
    docs = spark.read.parquet(os.path.join(mid_dir, "documents.parquet"))
    score = quality.quality_of(spark, quality.learn_quality(docs))
    labels = spark.read.parquet(os.path.join(mid_dir, "labels.parquet"))
    found = docs.join(labels, "doc_id").select("quality", (score("text") >= 0.5).cast("int").alias("kept"))
    assert found.where("quality != kept").count() <= 0.03 * found.count()


def test_quality_finds_faults_that_few_documents_have(spark, monkeypatch):
    monkeypatch.setattr(quality, "SAMPLE_DOCUMENTS", 200)
    shout = " ".join(f"{w.upper()}!!!" for w in WORDS * 3)  # deliberately bad text, made up for the test
    texts = [sentence(k, 40) for k in range(4000)] + [f"{shout} {k}" for k in range(4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = quality.quality_of(spark, quality.learn_quality(docs))
    assert {r.doc_id for r in docs.where(score("text") < 0.5).collect()} == set(range(4000, 4004))


def test_silent_labellers_do_not_make_texts_bad():
    counts = {
        "2222222": 14000000, "2221222": 550000, "2222122": 290000, "2221122": 23000, "2211222": 6500,
        "2221212": 4400, "2222212": 1700, "0222220": 370, "2220022": 360, "2212222": 340, "0222202": 330,
        "2000222": 290, "2000122": 70, "0221202": 38}
    good = quality.estimate_labels(np.array([list(map(int, v)) for v in counts]), np.array(list(counts.values()), float))
    assert (good > 0.5).tolist() == ["0" not in v for v in counts]


def test_empty_tables(docs):
    none = docs.where("false")
    assert near_duplicates.find_groups(none).count() == 0
    assert sharding.assign_shards(none, 4).count() == 0
    assert packing.pack_documents(none, default_tokenizer(), 1, 2048).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(none, default_tokenizer(), 2)).count() == 0
    assert language.learn_languages(none.selectExpr("*", "text as lang")).languages == []
    assert quality.learn_quality(none)[-1] > 0
