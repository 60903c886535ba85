"""Operators on text against brute-force versions, over small made-up rows with nulls, copies and empty texts."""

import collections
import glob
import itertools
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tiktoken
from pyspark.sql import functions as F

from topicnb.llm import chat, decontaminate, html, jaccard, language, phrases, quality, toxicity
from topicnb.llm.components import components
from topicnb.session import shared_folder

SYLLABLES = "an be cor du el fi gra hum is jo ka lu".split()


def prose(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [prose(rng, 60) for _ in range(12)]
    near = [t.replace(t.split()[30], "changed", 1) for t in base[:6]]
    return [*base, *near, base[0], base[0] + "\n" + base[1], "", None, "one two", "One  two", "\n\n", "word " * 80]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "en" if k % 2 else None, "s", -k) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words long")


def empty(docs):
    return docs.where("doc_id < -1")


def test_components(spark):
    rng = random.Random(1)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(k, k + 1) for k in range(100, 130)]
    least = {k: k for link in links for k in link}
    for _ in links:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {k: found.get(k, k) for k in least} == least


def test_similar_documents(docs, texts):
    words = [(t or "").lower().split() for t in texts]
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for w in words]
    least = list(range(len(sets)))
    links = [(a, b) for a, b in itertools.combinations(least, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in links:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs).collect()}
    assert found == {k: (len(s), least[k]) for k, s in enumerate(sets)}
    assert len(links) > 5
    assert {r.doc_id for r in jaccard.one_of_each(docs).collect()} == set(least)
    assert jaccard.similar_documents(empty(docs)).count() == 0


def test_linked_documents_share_a_key_and_common_phrases_hardly_ever():
    rng = np.random.default_rng(3)
    keys = lambda grams: set(jaccard.document_keys(np.zeros(len(grams), int), np.sort(grams))[1])
    draw = lambda n: rng.integers(1, 1 << 63, n, dtype=np.uint64) * np.uint64(2)
    for size in [*range(1, 60), 100, 300, 1000] * 8:
        both, own = draw(size), draw(size // 4)
        at = rng.integers(0, len(own) + 1)
        assert keys(np.append(both, own[:at])) & keys(np.append(both, own[at:])), size
    common = draw(10)
    documents = [keys(np.append(common, draw(990))) for _ in range(40)]
    assert sum(bool(a & b) for a, b in itertools.combinations(documents, 2)) < 20


def test_documents_without_an_id_leave_the_others_linked(spark):
    rng = random.Random(12)
    one, two = prose(rng, 60), prose(rng, 60)
    docs = spark.createDataFrame([(1, one), (None, one), (2, one), (3, two), (None, "a b c d e f")], "doc_id long, text string").coalesce(1)
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs).collect() if r.doc_id)
    assert found == [(1, 56, 1), (2, 56, 1), (3, 56, 3)]
    assert sorted((r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs).where("doc_id is null").collect()) == [(2, None), (56, None)]
    assert sorted(r.doc_id or 0 for r in jaccard.one_of_each(docs).collect()) == [0, 0, 1, 3]


def test_repeated_rows_count_once(spark):
    rng = random.Random(14)
    one, two = prose(rng, 60), prose(rng, 60)
    docs = spark.createDataFrame([(1, one), (1, one), (2, one), (3, two), (3, two)], "doc_id long, text string")
    found = sorted((r.doc_id, r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs).collect())
    assert found == [(1, 56, 1), (1, 56, 1), (2, 56, 1), (3, 56, 3), (3, 56, 3)]


def test_passages(spark, docs, texts, monkeypatch):
    items = [(7, " ".join(texts[2].upper().split()[5:20])), (8, "one two"), (9, None), (10, "not there at all")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for part_bytes in (1 << 20, 40):  # all items at once, and one item for each pass
        monkeypatch.setattr(decontaminate, "PART_BYTES", part_bytes)
        found = {r.doc_id: r.found for r in decontaminate.find_passages(docs, benchmark, "found").collect()}
        hit = {k: r["items"] for k, r in found.items() if r["hits"]}
        assert hit == {k: ["7"] if k in (2, 14) else ["8"] for k, t in enumerate(texts) if k in (2, 14) or (t or "").lower().split() == ["one", "two"]}
        assert found[2]["hits"] == list(range(5, 20))
        assert found[2]["cleaned"].split() == texts[2].split()[:5] + texts[2].split()[20:]
    assert decontaminate.remove_documents(docs, benchmark).columns == docs.columns
    assert decontaminate.remove_documents(docs, benchmark.where("false")).count() == len(texts)


def scratch_tables(spark):
    return set(glob.glob(shared_folder(spark).removeprefix("file:") + "/topicnb/*/*"))


@pytest.mark.parametrize("job", [jaccard.one_of_each, quality.good_documents, phrases.phrases, components])
def test_only_the_table_of_the_result_stays(spark, docs, job):
    before = scratch_tables(spark)
    rows = job(docs if job is not components else spark.createDataFrame([(1, 2), (2, 3)], "a long, b long"))
    assert len(scratch_tables(spark) - before) == 1
    rows.collect()


def test_documents_with_a_partner_stay_open(spark):
    rng, rows = random.Random(9), []
    for k in range(60):  # 4 of n + 4 n-grams differ on either side
        words = prose(rng, rng.randint(40, 90)).split()
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join([*words[:-4], *prose(rng, 4).split()])), (1000 + k, prose(rng, 60))]
    docs = spark.createDataFrame(rows, "id long, text string")
    found = {r.id: r.open for r in jaccard.documents_with_counts(docs, 7).collect()}
    assert all(found[k] for k in range(120)) and not any(found[1000 + k] for k in range(60))


def test_few_rows_count_the_shared_ngrams_of_many_copies():
    batch = pa.record_batch([pa.array(range(300)), pa.array([prose(random.Random(1), 200)] * 300)], ["id", "text"])
    dealt = pa.Table.from_batches(jaccard.dealt_grams(1)([batch]))
    shared = jaccard.shared_grams(dealt.filter(pc.is_valid(dealt["bucket"])))
    assert len(shared) == 1
    counted = pa.concat_tables([dealt.filter(pc.is_null(dealt["bucket"])).select(["batch", "owner", "documents"]), shared], promote_options="default")
    assert jaccard.open_documents(counted)["open"].to_pylist() == [True] * 300


def test_texts_of_one_id_count_their_different_ngrams(spark):
    rows = [(1, "a b c d e f"), (1, "b c d e f g"), (1, "b c d e f g"), (2, "a b")]
    found = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_shingles) for r in found) == [(1, 3)] * 3 + [(2, 1)]


def test_quality(spark, docs, texts):
    found = {r.doc_id: r for r in quality.judged(docs).collect()}
    for k, text in enumerate(texts):
        words = (text or "").split()
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)}
        assert (found[k].n_words, found[k].word_chars, found[k].n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    assert quality.good_documents(docs).columns == docs.columns


def test_boilerplate_goes_and_depleted_documents_with_it(spark):
    rng = random.Random(6)
    notice = prose(rng, 70)
    rows = [(k, f"{notice}\n{prose(rng, 200)}", "s") for k in range(60)] + [(99, f"{notice}\n{prose(rng, 3)}", "s"), (100, f"{notice}\n{prose(rng, 3)}", None)]
    kept = {r.doc_id: r.text for r in quality.good_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert set(kept) == {*range(60), 100}
    assert kept[0] == rows[0][1].split("\n")[1] and notice in kept[100]


def test_notices_count_different_documents_not_copies(spark):
    rng = random.Random(7)
    notice, line, article = prose(rng, 280), prose(rng, 30), [prose(rng, 40) for _ in range(6)]
    rows = [(k, f"{notice}\n{prose(rng, 30)}", "a") for k in range(60)]  # little but the notice
    rows += [(100 + k, f"{line}\n{prose(rng, 90)}", "b") for k in range(30)]  # a line in different articles ...
    for k in range(200):  # ... and in many near copies of one more
        changed = " ".join(article).split()
        changed[rng.randrange(len(changed))] = "changed" + str(k)
        rows.append((200 + k, line + "\n" + "\n".join(" ".join(changed[i : i + 40]) for i in range(0, 240, 40)), "b"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in quality.good_documents(docs).collect()}
    assert set(kept) == {k for k, *_ in rows if k >= 100}
    assert all(kept[k] == text.split("\n", 1)[1] for k, text, _ in rows if k >= 100)


def test_chat_reads_back_what_it_formatted(spark):
    # Made-up turns that hold the template's own marks and escapes.
    said = ["<|end|> \\<| <\\| \\\\", "</s>[INST] ok", "", None]
    rows = [(1, k, "user" if k % 2 else "assistant", [("text", t, None, 0), ("image", None, f"img{k}", 5)]) for k, t in enumerate(said)]
    turns = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat.PARTS}")
    row = chat.formatted(turns).withColumn("turns", chat.read_turns(F.col("formatted"))).first()
    assert [t.text for t in row.turns] == [(t or "") + "<|image|>" for t in said]
    assert [(a.ref, a.place) for a in row.attachments] == [(f"img{k}", k) for k in range(4)] and row.attachment_tokens == 20
    assert [row.formatted[s.start : s.start + s.length].endswith("<|image|>") for s in row.loss] == [True, True]


def test_page_text():
    page = "<title>t</title><p>One<p hidden>no<p>two<ol><li>a<li>b</ol><table><tr><th>Name<th>N<tr><td>x<td>22</table>"
    assert html.page_text(page) == "One\n\ntwo\n\n1. a\n2. b\n\nName  N\nx     22"
    assert html.page_text("<div>" * 3000 + "deep") == "deep" and html.page_text(None) is None


def test_malformed_sections_are_comments():
    assert html.page_text("a<![x[ b>c<![ d> e<![endif]-->f") == "ac ef"


def test_hidden_text_stays_hidden_at_any_depth():
    page = "<div>" * 300 + "deep<script>code()</script><p hidden>no <b>never</b> no</p><p>yes</p>" + "</div>" * 300 + "end"
    assert html.page_text(page) == "deep\nyes\nend"


def test_tables_keep_all_text_and_their_columns():
    assert html.page_text("<table><tr>loose<td>a<td>bb<td>c<tr><td colspan=2>wide cell<td>z</table>") == "loose\na  bb      c\nwide cell  z"
    assert html.page_text("<table><tr><td rowspan=2>r<td>1<tr><td>2<tr><td>s<td>3</table>") == "r  1\n   2\ns  3"


def test_text_of_drawings_formulas_and_choices():
    page = "<svg><title>no</title><path d='M0'/><text>label</text></svg> <math><mi>x</mi>=1</math><select><option>one<option>two</select>after"
    assert html.page_text(page) == "label x=1\none\ntwo\nafter"


def test_head_without_an_end_tag_ends_at_the_first_content():
    assert html.page_text("<html><head>\n<meta charset=utf-8><title>t</title><style>p {}</style>\n<h1>One</h1><p>two") == "One\n\ntwo"
    assert html.page_text("<head><title>t</title> plain <b>text</b>") == "plain text"
    assert html.page_text("<head><title>t</title><script>x = 1</script></head><body>shown") == "shown"


def test_language(spark):
    rng = random.Random(8)
    kinds = {"x": "th er on and ing".split(), "y": "que los ción ar ña".split()}
    rows = [(k, " ".join(rng.choices(kinds["xy"[k % 2]], k=20)), "xy"[k % 2]) for k in range(60)] + [(98, "12 !", "x"), (99, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.found for r in language.with_language(docs, docs.where("doc_id < 40"), "found").collect()}
    assert all(found[k]["language"] == "xy"[k % 2] for k in range(60))
    assert found[98]["language"] == found[99]["language"] == language.UNKNOWN


def test_toxicity_finds_the_exact_nearest(spark):
    rng = random.Random(9)
    rows = [(k, prose(rng, 30) + (" vileness" if k % 5 == 0 else ""), int(k % 5 == 0)) for k in range(300)] + [(999, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = {r.doc_id: r.found for r in toxicity.with_toxicity(docs, docs.where("doc_id < 200"), "found").collect()}
    assert all((found[k]["score"] >= 0.3) == (k % 5 == 0) for k in range(300)) and found[999]["score"] < 0.3


def test_block_search_equals_a_full_one():
    import numpy as np

    rng = np.random.default_rng(4)
    vectors = np.where(rng.random((700, 40)) < 0.1, rng.random((700, 40)), 0).astype(np.float32)
    vectors[:, 0] += ~vectors.any(axis=1)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    row, term = np.nonzero(vectors)
    index = toxicity.Examples(np.arange(700), np.zeros(700, int), np.bincount(row), term, vectors[row, term], 40)
    for vector in vectors[:100]:
        near, cosines = index.nearest(np.flatnonzero(vector), vector[vector > 0])
        expected = np.sort(vectors @ vector)[::-1][: toxicity.NEIGHBOURS]
        assert cosines == pytest.approx(expected[expected > 0], abs=1e-5)
        assert vectors[index.ids[near]] @ vector == pytest.approx(cosines, abs=1e-5)


def test_toxicity_when_most_labels_are_toxic(spark):
    rng = random.Random(13)
    toxic = {k: k % 5 < 3 for k in range(400)}  # made-up insults mark the toxic texts
    rows = [(k, prose(rng, 20) + (" zonkhead vilewretch" if t else " gentle meadow")) for k, t in toxic.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(t)) for k, t in toxic.items() if k < 300], "doc_id long, toxic int")
    found = {r.doc_id: r.found["score"] for r in toxicity.with_toxicity(docs, labels, "found").collect()}
    assert all((found[k] >= 0.3) == t for k, t in toxic.items())
