"""Corpus operators against brute-force versions on small made-up tables with odd rows."""

import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions

from pulsebook.llm import (fingerprints, html_extraction, language_id, language_model, line_dedup, near_dedup, packing,
                           page_trees, quality_rules, secret_scan, source_mixing)
from pulsebook.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, extra string"
WORDS = [f"w{i}" for i in range(400)]


def prose(start: int, count: int, step: int = 7) -> str:
    return " ".join(WORDS[(start + step * i + i * i) % len(WORDS)] for i in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(3, 120)
    rows = [(1, base, "en", "a", None), (2, base, "en", "a", None), (3, base + " x", "en", "b", "e"),
            (4, prose(200, 80, 11), "en", None, None), (5, "", None, "a", None), (6, None, "en", "a", None),
            (7, "one two", "fr", "b", None), (8, prose(50, 5000, 3), "en", "c", None),
            (9, "A shared line here\nA shared line here\nshort", "en", "a", None),
            (10, "  a SHARED line here \nanother line\nshort", "en", "b", None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (4, 1, 0), (8, 0, 0), (7, None, None)], "doc_id long, quality int, toxic int")


def test_repeated_lines_stay_in_the_first_document(docs):
    rows = {r.doc_id: r for r in line_dedup.dedup_lines(docs).collect()}
    assert rows[9].text == "A shared line here\nA shared line here\nshort"
    assert (rows[10].text, rows[10].n_lines, rows[10].n_dropped) == ("another line\nshort", 3, 1)
    assert (rows[6].text, rows[6].n_lines) == ("", 1)
    assert rows[2].text == "" and rows[3].extra == "e"


def test_runs_of_earlier_deliveries_count(spark, docs, tmp_path):
    runs = line_dedup.LineRuns(spark, str(tmp_path / "runs"))
    line_dedup.dedup_lines(docs.where("doc_id <= 9"), runs=runs).collect()
    later = line_dedup.dedup_lines(docs.where("doc_id = 10"), runs=runs).first()
    assert later.text == "another line\nshort"


def test_near_duplicates_share_the_smallest_id(docs):
    groups = {r.doc_id: r.group_id for r in near_dedup.group_near_duplicates(docs).collect()}
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8, 9: 9, 10: 10}


def test_near_copies_in_a_crowd_of_one_template_are_found(spark):
    """312 fillings of one template, about 0.7 alike, and 200 of them with a copy that is 0.82 like them."""
    def filled(number: int, other: int) -> str:
        return prose(3, 150) + " " + " ".join(f"f{number if i < 13 else other}x{i}" for i in range(30))

    copies = {2 * i + 1: 2 * i for i in range(200)}
    rows = [(i, filled(copies.get(i, i), i)) for i in range(512)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    groups = {r.doc_id: r.group_id for r in near_dedup.group_near_duplicates(table).collect()}
    assert groups == {i: copies.get(i, i) for i in range(512)}


def test_copies_hardly_nearer_than_their_template_are_found(spark):
    """400 fillings of one template, 0.79 alike, each with a copy that is 0.81 like it."""
    def filled(number: int, other: int) -> str:
        own = " ".join(f"f{number if i < 2 else other}x{i}" for i in range(22))
        return prose(3, 176) + " " + own

    rows = [(i, filled(i // 2, i if i % 2 else i // 2 + 100_000)) for i in range(800)]
    texts = pa.array([t for _, t in rows])
    pairs = near_dedup.similarity(texts[:3].take(pa.array([0, 0])), texts.take(pa.array([1, 2])))
    assert pairs[0] >= 0.8 > pairs[1] > 0.78
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    groups = {r.doc_id: r.group_id for r in near_dedup.group_near_duplicates(table).collect()}
    assert groups == {i: i // 2 * 2 for i in range(800)}


def test_only_parts_to_divide_go_on_to_the_next_level(spark, monkeypatch):
    """The first level gives a part of 80 texts of two components and one of 40 texts of a single one; the second halves the 80."""
    sizes, write = [], near_dedup.written

    def counted(rows, label):
        out = write(rows, label)
        sizes.append(out.count())
        return out

    monkeypatch.setattr(near_dedup, "written", counted)
    levels = len(near_dedup.DEPTHS)
    rows = [(i, i // 40, i, 0.9, [1, *[2 + i // 40] * (levels - 1)] if i < 80 else [9] * levels) for i in range(120)]
    paths = spark.createDataFrame(rows, "id long, component long, rare long, alike double, path array<long>")
    parts = {r.id: (r.key, r.level, r.mixed) for r in near_dedup._divided(paths).collect()}
    assert parts == {i: (2 + i // 40, 1, False) if i < 80 else (9, 0, False) for i in range(120)}
    assert sizes == [120]


def test_division_writes_each_text_once_however_deep_it_goes(spark, monkeypatch):
    """120 texts that only the last level would tell apart, if at all: 40 leave the others there, and 80 never part."""
    sizes, write = [], near_dedup.written

    def counted(rows, label):
        out = write(rows, label)
        sizes.append(out.count())
        return out

    monkeypatch.setattr(near_dedup, "written", counted)
    last = len(near_dedup.DEPTHS) - 1
    rows = [(i, i, 200 - i, 0.9, [*[1] * last, 2 if i < 80 else 3 + i % 2]) for i in range(120)]
    paths = spark.createDataFrame(rows, "id long, component long, rare long, alike double, path array<long>")
    parts = {r.id: (r.key, r.level, r.mixed, r.lead) for r in near_dedup._divided(paths).collect()}
    assert parts == {i: (2, last, True, 79) if i < 80 else (3 + i % 2, last, None, None) for i in range(120)}
    assert sizes == [120]


def test_thinned_links_connect_the_same_documents(spark):
    leaders, members = range(8), range(100, 400)
    pairs = [(m, leader) for m in members for leader in leaders if (m + leader) % 3] + [(500, 501), (502, 501), (503, 504)]
    thin = [tuple(r) for r in near_dedup.thinned(spark.createDataFrame(pairs, "a long, b long")).collect()]
    assert len(thin) <= len(members) + len(leaders) ** 2 + 3
    groups = connected_components(spark.createDataFrame(thin, "a long, b long")).collect()
    assert {r.node: r.component for r in groups} == dict.fromkeys([*leaders, *members], 0) | {
        500: 500, 501: 500, 502: 500, 503: 503, 504: 503}


def test_signatures_estimate_weighted_similarity():
    one, two = prose(0, 300), prose(0, 240) + " " + prose(17, 60, 13)
    texts = pa.array([one, two])
    signed = near_dedup.dart_signatures(*near_dedup.shingles(texts), 2)
    exact = near_dedup.similarity(texts[:1], texts[1:])[0]
    grams = [Counter(tuple(t.split()[i:i + 5]) for i in range(296)) for t in (one, two)]
    assert exact == pytest.approx((grams[0] & grams[1]).total() / (grams[0] | grams[1]).total())
    assert abs((signed[0] == signed[1]).mean() - exact) < 0.15


def test_mix_meets_targets_and_caps(spark):
    rows = [(i, "w " * (1 + i % 5), None, "abc"[i % 3] if i % 50 else None, None) for i in range(3000)]
    table = spark.createDataFrame(rows, SCHEMA)
    taken = source_mixing.mix_sources(table, [3, 1, 2])
    words = Counter()
    for row in taken.collect():
        words[row.source] += len(row.text.split())
    _, plan = source_mixing.plan_mix(table, [3, 1, 2], 1.5, 2.0, 17)
    assert max(r["count"] for r in taken.groupBy("doc_id").count().collect()) <= 2
    for row in plan.collect():
        assert row.target <= 2 * row.source_size + 1e-6
        assert words[row.source] == pytest.approx(row.target, abs=3)


def test_language_model_is_normalised_and_learns(docs):
    rows = {r.doc_id: r for r in language_model.score(docs, docs.where("doc_id <> 10")).collect()}
    assert rows[5].n_tokens == rows[6].n_tokens == 1
    assert rows[8].n_tokens == rows[8].n_known == 5001
    assert all(r.score < 0 and np.isfinite(r.score) for r in rows.values())
    model = language_model._start(None, np.zeros(0), np.ones(language_model.GROUPS))
    groups = np.arange(language_model.GROUPS)
    offsets = np.arange(len(groups) + 1)
    assert (10 ** language_model.group_log_probabilities(model, groups, offsets)).sum() == pytest.approx(1, abs=1e-4)


def test_quality_measures_and_verdicts(docs, labels):
    rows = {r.doc_id: r for r in quality_rules.judge(docs, labels).collect()}
    assert (rows[6].n_words, rows[6].kept) == (0, False)
    assert (rows[9].n_words, rows[9].n_dup_lines, rows[9].n_repeat_words, rows[9].word_chars) == (9, 1, 8, 35)
    assert rows[1].kept and rows[4].kept


def test_threshold_parts_good_from_bad():
    assert quality_rules.best_threshold(np.array([1.0, 2.0, 5.0, 6.0]), np.array([False, False, True, True])) == 3.5
    assert quality_rules.best_threshold(np.array([1.0, 2.0]), np.array([True, True])) == -np.inf


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    rows = packing.pack(docs, size=512, with_ids=True).collect()
    for doc in docs.collect():
        pieces = sorted((r for r in rows if r.doc_id == doc.doc_id), key=lambda r: r.piece)
        ids = [i for r in pieces for i in r.ids]
        assert ids == tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [0]
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in pieces)
    for number in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == number), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 512


def test_dominance_leaves_a_best_packing():
    counts = np.bincount([6, 4, 7, 7, 2, 5, 5, 9], minlength=11)
    fixed = packing.reduce_by_dominance(counts)
    assert sum(n for _, n in fixed + packing.best_fit(counts)) == 5


def test_pages_lose_what_surrounds_the_article(spark):
    page = ('<header>Site</header><nav>Menu</nav><div class="sidebar">Links</div><article><h1>T&eacute;st</h1><p>One <b>tw</b>o<br>three'
            '<p>four<script>x</script><div class="comments">Nice</div></article><footer>End</footer>')
    pages = spark.createDataFrame([(1, "http://a.b/1", page), (2, None, None), (3, "x", "")], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html_extraction.extract_text(pages).collect()} == {1: "Tést One two three four", 2: "", 3: ""}


def test_names_of_what_holds_the_article_do_not_drop_it():
    page = ('<body class="has-sidebar"><div class="sidebar">Links</div><div class="with-sidebar"><article class="post comments-open"><p>The story'
            '</p></article><div id="comments"><article class="comment">Nice</article></div></div></body>')
    assert html_extraction.extract(page, html_extraction.induce([page])) == html_extraction.extract(page, None) == "The story"


def test_names_do_not_drop_running_text():
    assert html_extraction.extract('<article><p class="social-science">One</p><p class="alert-text">Two</p></article>', None) == "One Two"
    assert html_extraction.extract('<div class="content-with-sidebar"><p>Text</p></div><div class="sidebar-left">Links</div>', None) == "Text"


@pytest.mark.parametrize("items", [5, 300])
def test_lists_of_any_length_match_past_an_added_item(items):
    entries = "".join(f"<li><{tag}>text</{tag}></li>" for tag in ("b", "i", "em", "code", "a") * (items // 5))
    one, other = (page_trees.parse(f"<ul>{more}{entries}</ul>") for more in ("", "<li><q>new</q></li>"))
    size, pairs = page_trees.match(one, other)
    assert size == len(pairs) == 2 + 2 * items
    assert all(a.label == b.label for a, b in pairs)


def test_deeply_nested_pages_give_their_text():
    page = "<article>" + "<div>" * 5000 + "One <b>tw</b>o<script>x</script><p>three" + "</div>" * 5000 + "<p>four</article>"
    unclosed = "<main>" + "<font>x" * 3000 + "<p>end</main>"
    for html, text in ((page, "One two three four"), (unclosed, "x" * 3000 + " end")):
        assert html_extraction.extract(html, html_extraction.induce([html, html + "<p>more"])) == text


def test_secret_candidates_cover_whole_texts(spark):
    # The credential is made up for this test.
    text = "word " * 5000 + 'token = "9f8e7d6c5b4a39281706"'
    table = spark.createDataFrame([(1, text, None, None, None), (2, None, None, None, None)], SCHEMA)
    found = secret_scan.scan_secrets(table, secret_scan.find_candidates(table).selectExpr("*", "true AS is_secret")).collect()
    assert [(r.doc_id, r.start, r.length, r.is_secret) for r in found] == [(1, 25009, 20, True)]


def test_assigned_values_are_candidates_whatever_they_hold():
    # The credentials are made up for this test.
    text = """password = "pa!s@s" API_KEY=hunter {"key": "abcdefgh"} Authorization: Bearer xyz, see QWERTYUIOPASDFGHJKL"""
    assert [text[a:b] for a, b in secret_scan.candidates(text)] == ["pa!s@s", "hunter", "abcdefgh", "xyz", "QWERTYUIOPASDFGHJKL"]


def test_short_and_unspaced_texts_have_fingerprints(spark):
    rows = [(i, f"a{i} b{i} c{i} d{i} e{i}") for i in range(40)]
    table = spark.createDataFrame(rows, "id long, text string")
    assert len({tuple(r[0]) for r in table.select(fingerprints.anchors(table.text)).collect()} - {()}) == 40
    one = "".join(chr(0x4E00 + 37 * i) for i in range(100))
    pair = spark.createDataFrame([(one, one[:50] + "\u3042" + one[50:])], "a string, b string")
    assert 0.8 < pair.select(fingerprints.likeness(fingerprints.anchors(pair.a), fingerprints.anchors(pair.b))).first()[0] < 1


def test_fingerprints_of_shared_halves(docs):
    found = docs.select("doc_id", fingerprints.anchors(docs.text).alias("a"))
    other = found.toDF("other_id", "b")
    rows = {(r[0], r[1]): r[2] for r in found.crossJoin(other).select("doc_id", "other_id", fingerprints.likeness(found.a, other.b)).collect()}
    assert rows[1, 2] == rows[5, 6] == 1 and rows[1, 4] == 0 and 0.5 < rows[1, 3] < 1


def test_languages_of_held_out_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    table = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = language_id.in_fold(table.doc_id, 0)
    rows = language_id.identify(table.where(held_out), table.where(~held_out)).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    odd = spark.createDataFrame([(1, None, "en"), (2, "12 34!", "en")], "doc_id long, text string, lang string")
    assert {r.lang_pred for r in language_id.identify(odd, table).collect()} == {"und"}


@pytest.mark.parametrize("run", [
    line_dedup.dedup_lines, near_dedup.drop_near_duplicates, packing.pack, lambda d: source_mixing.mix_sources(d, [1]),
    lambda d: language_id.identify(d, d), lambda d: language_model.score(d, d)])
def test_empty_tables_stay_empty(docs, run):
    assert run(docs.limit(0)).count() == 0


@pytest.mark.parametrize("run", [
    line_dedup.dedup_lines, near_dedup.drop_near_duplicates, lambda d: source_mixing.mix_sources(d, [1]),
    lambda d: language_id.identify(d, d), lambda d: language_model.score(d, d),
    lambda d: html_extraction.extract_text(d, "extra", "text")])
def test_columns_named_like_working_columns_stay(docs, run):
    names = ["_row", "_gone", "_lines", "_found", "_own", "_host", "_wrapper", "_copy", "_doc", "_place", "_source"]
    clashing = docs.where("doc_id < 8").select("*", *(functions.lit(n).alias(n) for n in names))
    rows = run(clashing).select(names).distinct().collect()
    assert [tuple(r) for r in rows] == [tuple(names)]


def test_tables_without_rows_give_none(docs, labels):
    empty = docs.limit(0)
    assert quality_rules.judge(empty, labels).count() == html_extraction.extract_text(empty, "extra", "text").count() == 0
    assert empty.select(fingerprints.anchors(empty.text)).count() == 0
