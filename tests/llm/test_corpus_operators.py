"""The corpus operators against brute force, exact round trips and small made-up texts with odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stationlab.llm import html_extraction, line_dedup, near_duplicates, packing, passage_dedup, token_files
from stationlab.llm.components import components
from stationlab.llm.decontamination import contamination
from stationlab.llm.outliers import text_outliers
from stationlab.llm.quality_ranking import score_documents, train_ranking

SCHEMA = "doc_id long, text string, lang string, source string, id string, component string, size int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer files")


def sentence(seed: int, words: int = 60) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abdeiklmnorstu"), rng.integers(2, 8))) for _ in range(words))


def table(spark, texts: dict[int, str | None]):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "xx", None, "clash", "clash", 1) for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def samples(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/benchmark.parquet")


@pytest.fixture(scope="module")
def odd_texts(spark):
    base = sentence(1)
    return table(spark, {1: base, 2: base, 3: base.replace(" ", "  ").upper(), 4: None, 5: "", 6: " \n\t ", 7: "word",
                         8: "word", 9: "é ü ñ 日本語 \U0001f600", 10: base + " " + sentence(2, 3), 11: "x" * 300_000,
                         12: "\n".join([sentence(3, 12)] * 4)})


def shingles(text: str | None, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return frozenset(tuple(words[i: i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 140)}


def test_components_take_few_stages(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)], "a long, b long").localCheckpoint()
    context = spark.sparkContext
    context.setJobGroup("components", "components of a chain and a star")
    try:
        assert components(edges).count() == 71
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    assert sum(len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup("components")) < 100


def test_near_duplicates_equal_brute_force(samples):
    docs, _ = samples
    sets = {r.doc_id: shingles(r.text, 3) for r in docs.collect()}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if (both := len(sets[a] & sets[b])) and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicates.near_duplicates(docs, 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), g, g == i) for i, g in group.items()}


def test_near_duplicates_of_odd_rows(odd_texts):
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(odd_texts, 3, 85).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, 10: 1, 11: 11, 12: 12}
    assert near_duplicates.near_duplicates(odd_texts.limit(0)).count() == 0


def test_sketches_merge_and_estimate():
    keys = np.arange(1, 3001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(16)
    sketch = lambda part: near_duplicates.registers(part, np.array([0, len(part)]))
    a, b = keys[:2000], keys[1000:]
    assert (near_duplicates.merged(sketch(a), sketch(b)) == sketch(keys)).all()
    above, below = (sketch(a) > sketch(b)).sum(), (sketch(a) < sketch(b)).sum()
    grid = np.linspace(0, 1, 101)
    best = grid[np.argmax(near_duplicates.log_likelihood(above, below, 150 - above - below, 2000, 2000, grid))]
    assert abs(best - 1 / 3) < 0.12


def test_no_link_is_ruled_out_by_its_registers():
    """Every pair from the threshold up to equal sets must reach the exact check, whatever the sizes; unlike ones should not."""
    rng = np.random.default_rng(5)
    for percent in (80, 85):
        judge = near_duplicates.possible_links(percent)
        for size in (7, 20, 150, 2000):
            for shared in {percent, 90, 95, 99}:
                both = -(-shared * size // 100)  # of ``size`` shingles in either text
                pairs = [(rng.integers(0, 2**48, size, dtype=np.uint64), rng.integers(both, size + 1)) for _ in range(150)]
                left, right = [k[:cut] for k, cut in pairs], [np.append(k[:both], k[cut:]) for k, cut in pairs]
                assert possible_share(judge, left, right) == 1, (percent, size, shared)
        unlike = [rng.integers(0, 2**48, 300, dtype=np.uint64) for _ in range(150)]
        assert possible_share(judge, [k[:200] for k in unlike], [k[100:] for k in unlike]) == 0


def possible_share(judge, left: list[np.ndarray], right: list[np.ndarray]) -> float:
    """How many of the pairs of sets the judge lets through."""
    sizes = [np.array([len(k) for k in side]) for side in (left, right)]
    sketches = [near_duplicates.registers(np.concatenate(side), np.append(0, np.cumsum(n))) for side, n in zip((left, right), sizes)]
    return judge(*sketches, *sizes).mean()


def test_contamination_equals_brute_force(spark, samples):
    docs, items = samples
    short = spark.createDataFrame([(900, "Only Four Words here"), (901, None), (902, "!!")], items.schema)
    extra = spark.createDataFrame([(10**6, "so only, four words: HERE stand", None, None, 0)], docs.schema)
    docs, items, low = docs.union(extra), items.union(short), LOWER
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(low))
    windows = {}
    for r in items.collect():
        w = words(r.text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i: i + 10]), set()).add(str(r.item_id))
    expected = {}
    for r in docs.collect():
        w, hit, found = words(r.text), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if (run := tuple(w[i: i + size])) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[run]
        expected[r.doc_id] = (len(w), len(hit), sorted(found), bool(hit))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in contamination(docs, items).collect()}
    assert got == expected and got[10**6][:2] == (6, 4)


def test_contamination_in_several_passes(samples, monkeypatch):
    docs, items = samples
    rows = lambda: sorted(map(str, contamination(docs, items).collect()))
    whole = rows()
    monkeypatch.setattr("stationlab.llm.decontamination.PASS_CHARS", 2_000)
    assert rows() == whole


def test_benchmark_passages_go_without_an_id_too(spark, tmp_path):
    item = sentence(70, 12)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, f"So {item}"), (None, "Clean."), (None, None), (4, item), (5, "Clean.")], "doc_id long, text string")
    found = corpus_pipeline.unseen_documents(spark, docs, str(tmp_path)).collect()
    assert sorted(map(str, found)) == sorted(map(str, docs.where("text is null or text = 'Clean.'").collect()))


@needs_tokenizer
def test_packing_places_every_token_once(odd_texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = {r.doc_id: r.text for r in odd_texts.collect()}
    pieces = sorted(packing.pack_documents(odd_texts, TOKENIZER, capacity=64).collect(), key=lambda r: (r.sequence_id, r.offset))
    place = {}
    for r in pieces:
        assert r.offset == place.get(r.sequence_id, 0) and r.offset + r.length <= 64
        place[r.sequence_id] = r.offset + r.length
    for i, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own = sorted((r for r in pieces if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in own] == list(np.cumsum([0] + [r.length for r in own[:-1]])) and sum(r.length for r in own) == len(ids)
        assert all(zlib.crc32(ids[r.start: r.start + r.length].tobytes()) == r.ids_crc32 for r in own)


def test_pack_plan_fills_sequences():
    runs = packing.plan_packs({64: 3, 40: 10, 24: 10, 1: 5}, 64)
    used = {}
    for r in runs:
        for s in range(r.sequence, r.sequence + r.count):
            assert used.get(s, 0) == r.offset
            used[s] = r.offset + r.length
    assert max(used.values()) == 64 and len(used) == 14


@needs_tokenizer
def test_token_files_round_trip(spark, odd_texts, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    token_files.write_token_files(odd_texts, str(tmp_path / "tokens"), TOKENIZER)
    start = 0
    for r in sorted(token_files.read_token_files(spark, str(tmp_path / "tokens"), with_ids=True).collect(), key=lambda r: r.doc_id):
        ids = tokenizer.encode(odd_texts.where(F.col("doc_id") == r.doc_id).first().text or "", add_special_tokens=False).ids + [1]
        assert (r.start, r.n_tokens, r.ids) == (start, len(ids), ids)
        start += len(ids)


def test_codes_of_every_width():
    ids = np.concatenate([np.repeat(np.arange(300), 3), np.arange(70_000), [5, 5]]).astype(np.uint32)
    assert (token_files.decode_ids(*token_files.encode_ids(ids), len(ids)) == ids).all()


def test_nearly_equal_lines_stay_once(spark, odd_texts):
    line, other = sentence(20, 40), sentence(21, 40)
    changed = line.replace(line.split()[5], "changed", 1)
    docs = table(spark, {1: f"Title\n{line}", 2: f"Title\n{other}\n{changed}", 3: f"{other}\nTitle", 4: None, 5: ""})
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.dedup_lines(docs).collect()}
    assert found == {1: (f"Title\n{line}", []), 2: (other, [0, 2]), 3: ("", [0, 1]), 4: (None, []), 5: ("", [])}
    repeated = line_dedup.dedup_lines(odd_texts).where("doc_id = 12").first()
    assert repeated.removed_lines == [1, 2, 3] and repeated.id == "clash"
    assert line_dedup.dedup_lines(docs.limit(0)).count() == 0


def test_short_lines_repeat_only_exactly(spark):
    docs = table(spark, {1: "Read more\n\nPage 1\n \n日本語", 2: "Page 2\n\nREAD MORE\n \n日本語\n日本人"})
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.dedup_lines(docs).collect()}
    assert found == {1: ("Read more\n\nPage 1\n \n日本語", []), 2: ("Page 2\n\n \n日本人", [2, 4])}


def test_short_lines_with_one_change_are_copies(spark):
    lines = {k: sentence(200 + k, 40)[:size] for k, size in enumerate([55, 60, 70, 80, 90, 100] * 5)}
    letters = {2 * k: line for k, line in lines.items()} | {2 * k + 1: line[:30] + "Q" + line[31:] for k, line in lines.items()}
    chinese = "".join(chr(0x4E00 + int(c)) for c in np.random.default_rng(5).integers(0, 5000, 60))
    words = {1000: f"{sentence(300, 9)[:50]} early {sentence(301, 12)[:44]}", 1002: chinese}
    words |= {1001: words[1000].replace("early", "later"), 1003: chinese[:30] + "\u4dff" + chinese[31:]}
    found = {r.doc_id: r.removed_lines for r in line_dedup.dedup_lines(table(spark, letters | words)).collect()}
    assert found == {i: [0] if i % 2 else [] for i in found}


def test_repeated_passages_leave_their_ranges(spark):
    passage = ". ".join(sentence(k, 13) for k in range(30, 34)) + "."
    texts = {1: f"First words. {passage} And an end.", 2: f"Something else here. {passage}", 3: sentence(40), 4: None, 5: ""}
    found = {r.doc_id: r for r in passage_dedup.dedup_passages(table(spark, texts)).collect()}
    assert found[1].text == texts[1] and found[3].text == texts[3] and found[4].text is None
    (gone,) = found[2].removed
    assert texts[2][gone.start: gone.end] == passage and found[2].text == "Something else here. "


def test_passages_without_punctuation_or_spaces_are_found(spark):
    def characters(seed: int, first: int, kinds: int, size: int) -> str:
        return "".join(chr(first + int(c)) for c in np.random.default_rng(seed).integers(0, kinds, size))

    texts = {}
    for k in range(40):
        for copy in range(2):
            texts[2 * k + copy] = f"{sentence(1000 + 2 * k + copy, 30)} {sentence(2000 + k, 51)} {sentence(3000 + 2 * k + copy, 30)}"
    for k, (first, kinds, size) in enumerate([(0x4E00, 5000, 80), (0x3041, 80, 80), (0x0E01, 46, 120)]):
        for copy in range(2):
            texts[100 + 2 * k + copy] = characters(2 * k + copy, first, kinds, 50) + characters(90 + k, first, kinds, size) + characters(50 + 2 * k + copy, first, kinds, 50)
    found = {r.doc_id: r.removed for r in passage_dedup.dedup_passages(table(spark, texts)).collect()}
    assert {i for i, removed in found.items() if removed} == {i for i in texts if i % 2}


def test_articles_without_surroundings(spark):
    page = ("<html><head><title>no</title></head><body><nav><a href=/>Menu</a></nav><div class='post p12'><h1>Head &amp; tail</h1>"
            "<p>One<br>two <b>three</b></p><p class=notice>no</p><p>{}</p></div><div class='comments'><p>no</p></div></body>")
    rows = [(k, "http://a.example/x", page.format(sentence(k))) for k in range(5)] + [(5, None, None), (6, "odd", "plain < text")]
    found = {r.page_id: r.text for r in html_extraction.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Head & tail\n\nOne two three\n\n{sentence(k)}" for k in range(5)} | {5: "", 6: "plain < text"}


def test_layout_classes_do_not_hide_a_page():
    page = '<html class="no-ads"><body class="has-sidebar"><main class="with-menu"><p>Kept.</p></main><div class="sidebar">Gone.</div></body>'
    assert [block.text for block in html_extraction.page_blocks(page)] == ["Kept."]


def test_wrappers_named_after_a_sidebar_keep_their_article():
    text = sentence(50)
    texts = lambda page: [block.text for block in html_extraction.page_blocks(page)]
    side, talk = "<div class='sidebar'><p>Gone.</p></div>", f"<div id='comments'><article class='comment'><p>{sentence(51, 300)}</p></article></div>"
    assert texts(f"<body><div class='content-sidebar-wrap'><main><p>Short.</p></main>{side}</div><p>{text}</p>") == ["Short.", text]
    assert texts(f"<body><div id='page' class='has-sidebar'><div><p>{text}</p></div>{side}{talk}</div>") == [text]
    assert texts(f"<body><article class='post category-social comments-open'><p>{text}</p></article>{talk}") == [text]


def test_articles_keep_title_lead_and_every_part(spark):
    long, other = sentence(60, 200), sentence(61, 200)
    top, end = "<div id='top'><h1>Site name</h1></div>", "<div class='end'><p>© 2020 Site name. All rights reserved.</p></div>"
    post = "<div class='post'><div class='title'><h2>Title</h2></div><p>Lead</p><div class='body'><p>{}</p></div></div>"
    second = "<div class='body'><p>Short.</p></div><div class='story'><h2>Other</h2><p>{}</p></div>"
    pages = [f"<article><h1>Title</h1><p>Lead</p><div class='body'><p>{long}</p></div></article>", top + post.format(long) + end,
             *[f"<div class='body'><p>{long}</p></div>"] * 3, second.format(other)]
    rows = [(k, f"http://{'abcccc'[k]}.example/", f"<body>{page}</body>") for k, page in enumerate(pages)]
    found = html_extraction.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert texts[0] == texts[1] == f"Title\n\nLead\n\n{long}"
    assert texts[2] == long and texts[5] == f"Other\n\n{other}"


def test_quality_is_learned_from_all_labelled_documents(spark):
    by_hash = [r.id for r in spark.range(22_000).orderBy(F.xxhash64("id")).collect()]
    bad = F.col("id").isin(by_hash[-150:])  # few, and the last in the order of hashes
    docs = spark.range(22_000).select(F.col("id").alias("doc_id"), F.when(bad, F.concat(F.lit("$$ ## 77 "), "id")).otherwise(
        F.concat(F.lit("the river runs to the sea "), F.sha2(F.col("id").cast("string"), 256))).alias("text"), (~bad).cast("int").alias("quality")).cache()
    found = score_documents(docs, train_ranking(docs, docs)).join(docs, "doc_id")
    assert found.where(F.col("accepted") != (F.col("quality") == 1)).count() <= 1  # the threshold may stand on a document


def test_outliers_spare_good_documents(spark, samples, sf001, odd_texts):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = text_outliers(samples[0]).join(labels, "doc_id").where("not base_failed")
    shares = {r.quality: r.kept for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1] > 0.98 and shares[0] < 0.2
    odd = {r.doc_id: r for r in text_outliers(odd_texts).collect()}
    assert len(odd) == 12 and odd[4].base_failed and not odd[4].kept and odd[12].n_dup_lines == 3 and odd[12].n_repeat_words == 48
    assert text_outliers(odd_texts.limit(0)).count() == 0
