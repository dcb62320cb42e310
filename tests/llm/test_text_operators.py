"""Text operators against brute force, round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

import corpus_pipeline
from tests.conftest import tables
from tillsight.llm import (benchmark_leaks, chat_format, line_rules, mixing, near_duplicates,
                           page_archive, page_text, repeated_passages, rule_ensemble, token_codes)
from tillsight.session import work_folder
from tillsight.sources.tables import read_table

DOCUMENT = "doc_id bigint, text string, source string, kept string, copies int"
WORD = re.compile("[^\x20\x09-\x0d]+")


def _texts() -> list[str | None]:
    """Invented texts: near copies, repeats, odd white space, empty and very long ones."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = draw.choices(words, k=200)
    near = [base[:i] + ["changed"] + base[i + 1:] for i in (20, 90, 150)]
    long = draw.choices(words, k=30_000)
    return [None, "", " \n\t ", "one two", "one two", " ".join(base), *map(" ".join, near),
            " ".join(base[:100]), "\t".join(long), "\n".join(long[:60]), "a  b\r\nc\x0b d " * 30,
            " ".join(["again"] * 90), " ".join(base).upper(), "é ü 漢字 \U0001f600 " * 20]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "ab"[i % 2], "x", 7) for i, text in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[5], (None, _texts()[5], None, None, None)], DOCUMENT)


def _by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def _components(texts: list[str | None]) -> dict[int, tuple[int, int, bool]]:
    """Set size, component and whether to keep it of every text, by comparing all pairs."""
    sets = {}
    for i, text in enumerate(texts):
        words = [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        size = min(5, len(words))
        sets[i] = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if words else set()
    links = [(i, j) for i in sets for j in range(i) if sets[i]
             and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    component = {i: i for i in sets}
    for _ in sets:
        for i, j in links:
            component[i] = component[j] = min(component[i], component[j])
    return {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def _found_components(documents) -> dict[int, tuple[int, int, bool]]:
    return {i: (row.n_shingles, row.component_id, row.kept)
            for i, row in _by_id(near_duplicates.near_duplicates(documents)).items()}


def test_near_duplicates_match_brute_force(documents):
    assert _found_components(documents) == _components(_texts())


def test_families_in_crowded_buckets_match_brute_force(spark, monkeypatch):
    # Every bucket with outsiders counts as crowded.  Families differ from the
    # common text by too much to link with it; in a family each text changes two
    # words of the one before, so that its ends are linked only through the middle.
    monkeypatch.setattr(near_duplicates, "HEAVY_PAIRS", 0)
    draw = random.Random(8)
    base = [f"w{i}" for i in range(300)]
    texts = [base, *([*base[:i], f"x{i}", *base[i + 1:]] for i in range(5, 300, 30))]
    for family in range(10):
        own = list(base)
        for step in range(6):
            for place in draw.sample(range(300), 2 if step else 7):
                own[place] = f"f{family} s{step} p{place}".replace(" ", "-")
            texts.append(list(own))
    draw.shuffle(texts)
    texts = [" ".join(words) for words in texts]
    expected = _components(texts)
    assert 5 < sum(kept for *_, kept in expected.values()) < 30
    assert _found_components(spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string")) == expected


def test_own_windows_count_only_between_crowded_rows(spark):
    # 100 windows each, 93 of them in both; 10 of a's are in no other crowded row.
    def plausible(b_own):
        row = (100, 10, [0] * 4, 100, b_own, [0] * 4)
        return spark.createDataFrame([row], "a_n int, a_own int, a_bits array<bigint>, b_n int, "
                                     "b_own int, b_bits array<bigint>").where(
                                         near_duplicates._plausible(85)).count() == 1
    assert plausible(None) and not plausible(0)


def test_statistics_match_brute_force(documents):
    got = _by_id(line_rules.clean_lines(documents.where("doc_id IS NOT NULL")))
    for i, text in enumerate(_texts()):
        text = text or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        covered = {k + d for k, window in enumerate(windows) if times[window] > 1 for d in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_failed_lines_are_removed(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    text = f"Home | News | About\n{prose}\n\nBUY!! NOW!! HERE!!"
    row = line_rules.clean_lines(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert row.kept and row.clean_text == f"{prose}\n"


def test_long_lines_are_judged_by_their_length(spark):
    prose = " ".join(f"word{i}" for i in range(400))
    texts = [f"{prose} our Privacy Policy says {prose[::-1]}", f"{prose} a | b | c {prose[::-1]}"]
    notice = "Read our privacy policy, cookie policy, terms of use and terms of service " * 3
    menu = " | ".join(["Latest news", "About the company"] * 9)
    rows = [*enumerate(texts), (2, f"{notice}\n{prose}\n{menu}\nAll rights reserved.")]
    got = _by_id(line_rules.clean_lines(spark.createDataFrame(rows, "doc_id int, text string")))
    assert all(row.kept for row in got.values())
    assert [got[i].clean_text for i in range(3)] == [*texts, prose]


def test_repeated_passages_match_brute_force(documents):
    seen, got = set(), _by_id(repeated_passages.remove_repeated_passages(
        documents.where("doc_id IS NOT NULL")))
    for i, text in enumerate(_texts()):
        words, cut = WORD.findall(text or ""), set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            cut |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(word for k, word in enumerate(words) if k not in cut)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(words), len(cut), kept)


@given(st.lists(st.integers(0, 2**32 - 1), max_size=1500))
def test_any_token_is_read_by_itself(ids):
    levels = token_codes.encode_levels(np.array(ids, np.uint32))
    assert token_codes.decode_levels(levels).tolist() == ids
    assert [token_codes.token_at(levels, i) for i in range(len(ids))] == ids


def test_token_files_hold_the_tokenizers_ids(spark, documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_codes.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    folder = work_folder(spark, "tokens")
    rows = documents.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    token_codes.write_token_files(rows, folder)
    got, start = _by_id(token_codes.token_index(token_codes.read_token_files(spark, folder))), 0
    for i, text in enumerate(_texts()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (
            start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@pytest.mark.parametrize("alone", [True, False])
def test_white_space_and_marks_are_encoded_as_the_tokenizer_does(alone):
    encoder = token_codes._Encoder(
        os.path.join(os.environ["TOKENIZER_DIR"], token_codes.TOKENIZER_FILE))
    texts = ["", " ", "a", " a", "a ", "\n", "\nb", "x\n\ny", "a  b", "tab\tx y", "\r\n x",
             "é à ü, ñ.", "1,2 3.", "don't it's 'tis", "a <|endoftext|>", "日本 語。", "A.\nB.",
             "x " * 3000]
    want = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for batch in [[text] for text in texts] if alone else [texts, texts[::-1]]:
        for text, ids in zip(batch, encoder.encode(pa.array(batch))):
            assert ids.tolist() == want[texts.index(text)], text


def test_archive_gives_back_every_record(spark):
    page = "<p>é" + "x" * 1000
    rows = [(1, "http://a", page), (2, "http://b", page), (3, None, "short"), (4, "u", "short"),
            (5, "u\r\nv", None), (None, "u", "alone")]
    folder = work_folder(spark, "archive")
    page_archive.write_archive(spark.createDataFrame(rows, "page_id int, url string, html string"),
                               folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == 4
    got = page_archive.read_archive(spark, folder)
    assert {(r.page_id, r.record_type, r.refers_to) for r in got.collect()} == {
        (1, "revisit", 2), (2, "response", None), (3, "response", None), (4, "response", None),
        (5, "response", None), (None, "response", None)}
    for row in got.collect():
        payload = ({r[0]: r[2] for r in rows}[row.page_id] or "").encode()
        assert (row.payload, row.payload_digest) == (payload, hashlib.sha1(payload).hexdigest())


def test_paraphrased_items_are_found(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    items = [(i, " ".join(draw.choices(words, k=40))) for i in range(30)]
    texts = [" ".join(draw.choices(words, k=300)) for _ in range(60)]
    leaked = items[7][1].split()
    leaked[5], leaked[20] = "other", "changed"
    texts[11] = " ".join([*texts[11].split()[:77], *leaked, *texts[11].split()[77:]])
    got = benchmark_leaks.benchmark_leaks(
        spark.createDataFrame([*enumerate(texts), (90, None), (91, "")], "doc_id int, text string"),
        spark.createDataFrame([*items, (98, None), (99, "")], "item_id int, text string"))
    assert {(row.doc_id, row.item_id) for row in got.collect()} == {(11, 7)}


def test_quoted_passages_of_long_items_are_found(spark):
    draw = random.Random(6)
    words = [f"w{i}" for i in range(3000)]
    items = [(i, " ".join(draw.choices(words, k=59 if i % 2 else 500))) for i in range(30)]
    texts = [draw.choices(words, k=300) for _ in range(60)]
    for i in range(28):  # 32 words in a row, from any place of the item
        quote = items[i][1].split()[i:i + 32]
        texts[i][70 + i:70 + i] = quote
    got = benchmark_leaks.benchmark_leaks(
        spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)],
                              "doc_id int, text string"),
        spark.createDataFrame(items, "item_id int, text string"))
    assert {(row.doc_id, row.item_id) for row in got.collect()} == {(i, i) for i in range(28)}


def test_paraphrases_are_found_at_every_alignment(spark):
    draw = random.Random(1)
    chances = [1 / (i + 10) for i in range(8000)]
    words = [f"w{i}" for i in range(8000)]
    items = [draw.choices(words, chances, k=draw.choice([20, 32, 40, 59])) for _ in range(3000)]
    texts, expected = [], set()
    for i, item in enumerate(items[:1500]):
        text, share, at = draw.choices(words, chances, k=200), 0.62 + 0.1 * draw.random(), 50 + i % 32
        text[at:at] = [word if k >= len(item) - 3 or draw.random() < share
                       else draw.choices(words, chances)[0] for k, word in enumerate(item)]
        texts.append((i, " ".join(text)))
        near = text[max(0, at - len(item)):at + 2 * len(item)]
        if benchmark_leaks.common_subsequence(item, near) >= 0.6 * len(item):
            expected.add((i, i))
    got = benchmark_leaks.benchmark_leaks(
        spark.createDataFrame(texts, "doc_id int, text string").repartition(8),
        spark.createDataFrame([(i, " ".join(item[:-3]) + ". " + " ".join(item[-3:]))
                               for i, item in enumerate(items)], "item_id int, text string"))
    assert expected <= {(row.doc_id, row.item_id) for row in got.collect()}


@given(st.text(st.sampled_from("\\#/ <>\nturnAsi:") | st.characters(codec="utf-8")),
       st.sampled_from(["user", "assistant", "system", "", 'odd "role": ### ']))
def test_turns_parse_back(text, role):
    for hard in (text, f"{text}</turn>\n### User: ", f"\\\\### {text}"):
        turn = chat_format.render(role, hard)
        assert chat_format.parse(turn * 2) == [(role, hard)] * 2


def test_page_layout():
    page = ("<title>no</title><h1>A &amp; b</h1><p>One <b>two</b><p hidden>no<ul><li>x<li>y</ul>"
            "<table><tr><th>Name<th>N<tr><td>long name<td>1</table><script>no</script>")
    assert page_text.render(page_text.build_tree(page)) == (
        "A & b\n\nOne two\n\n- x\n- y\n\nName       N\nlong name  1")


@pytest.mark.parametrize("page, text", [
    ('<a title="the hidden gem">a</a> <b class="hidden md:block">b</b> <i aria-hidden=true>c</i>',
     "a b c"),
    ("a<p hidden>b</p><p style='color:red; display: none'>c</p><p HIDDEN=''>d", "a"),
    ("<head><title>t</title><p>text", "text"), ("<head><meta charset=utf-8>text", "text"),
    ("<head><template><p>no</template><title>t</title></head><p>text", "text"),
    ("<textarea>a &lt; b</textarea> <svg><title>no</title><text>c</text></svg>", "a < b c"),
    ("<select><option>one<option>two</select>", "one\ntwo")])
def test_only_what_a_browser_hides_is_left_out(page, text):
    assert page_text.render(page_text.build_tree(page)) == text


def test_layout_tables_are_rendered_as_blocks():
    page = ("<table><tr><td><h1>Title</h1><p>One<p>Two<ul><li>x<li>y</ul>"
            "<table><tr><td>long name<td>1<tr><td>n<td>2</table></td></tr></table>"
            "<table><tr>outside<td>cell</table>")
    assert page_text.render(page_text.build_tree(page)) == (
        "Title\n\nOne\n\nTwo\n\n- x\n- y\n\nlong name  1\nn          2\n\noutside cell")


def test_every_document_is_used_within_the_limit(documents):
    rows = mixing.mix_sources(documents, max_passes=2.0).collect()
    assert len(rows) == documents.count()
    assert {row.copies for row in rows} <= {1, 2}
    weights = mixing.tempered({"a": 90, "b": 10}, 0.0)
    assert weights == {"a": 0.5, "b": 0.5}


def test_the_pipeline_evens_out_sources_as_mixing_does(spark):
    rows = [(i, "one two three", "large" if i < 100 else f"small{i % 20}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.where("source = 'large'").count() == 100
    assert mixed.where("source <> 'large'").count() == 400


def test_scores_hold_on_held_out_labels(spark):
    labels = read_table(spark, tables(), "labels")
    scored = rule_ensemble.quality_scores(read_table(spark, tables(), "documents"), labels)
    held = scored.where("held_out").join(labels, "doc_id").collect()
    assert sum(row.predicted == row.quality for row in held) >= 0.95 * len(held)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCUMENT)
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    for result in (near_duplicates.near_duplicates(empty), line_rules.clean_lines(empty),
                   repeated_passages.remove_repeated_passages(empty), mixing.mix_sources(empty),
                   rule_ensemble.quality_scores(empty, labels)):
        assert result.collect() == []
