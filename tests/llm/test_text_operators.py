"""Corpus operators on small made-up rows, against plain Python."""

from __future__ import annotations

import re

import numpy as np
import pyarrow.fs as pafs
import pytest
from hypothesis import given, settings, strategies as st

import corpus_pipeline
from crmlake.llm import bpe_words, common
from crmlake.llm.line_quality import fit_line_field, score_quality
from crmlake.llm.line_templates import drop_recurring_lines
from crmlake.llm.license_scan import license_phrases, scan_licenses
from crmlake.llm.page_text import extract_text
from crmlake.llm.phrase_index import contamination, index_terms, item_terms, proximity_matches, word_items
from crmlake.llm.token_files import read_token_files, write_token_files
from crmlake.llm.web_archives import assemble_captures, digest, read_archives, write_archives
from crmlake.llm.word_encoding import decode_documents, encode_documents

# Made up for the test: odd texts, repeated rows and an extra column whose name clashes with results.
TEXTS = [None, "", " ", "Hello  world\n\nit's 3 o'clock ", "a<|endoftext|> b", "͸ new letter", "naïve 日本語 \U0001f600!",
         "\x85\xa0　 wide", "word " * 3000, "same text here", "same text here", "tab\tand\r\nline"]
DOCS = "doc_id long, text string, words string, score string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(TEXTS)], DOCS)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_str(bpe_words.tokenizer_file())


def empty(docs):
    return docs.where("false")


def test_encoding_equals_the_tokenizer_and_decodes_back(spark, docs, tokenizer):
    encoded = encode_documents(docs, bpe_words.tokenizer_file())
    for row in decode_documents(encoded, bpe_words.tokenizer_file()).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert row.text == text
    assert encode_documents(empty(docs), bpe_words.tokenizer_file()).count() == 0


def test_word_split_agrees_with_the_tokenizer(spark, tokenizer):
    found = []

    @settings(max_examples=300, deadline=None)
    @given(st.text(max_size=30))
    def collect(text):
        found.append(text.encode("utf-8", "ignore").decode())

    collect()
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(found)], "doc_id long, text string")
    for row in encode_documents(rows, bpe_words.tokenizer_file()).collect():
        assert row.ids == tokenizer.encode(found[row.doc_id], add_special_tokens=False).ids, repr(found[row.doc_id])


def test_invalid_bytes_decode_like_the_tokenizer(spark, tokenizer):
    ids = [[0x40, 188, 222], [], None, [50256, 188]]
    rows = decode_documents(spark.createDataFrame(list(enumerate(ids)), "doc_id long, ids array<int>"), bpe_words.tokenizer_file()).collect()
    for row in rows:
        assert row.text == tokenizer.decode(ids[row.doc_id] or [], skip_special_tokens=False)


def test_token_files_read_back_only_what_is_asked(spark, docs, tokenizer):
    import numpy as np
    folder = common.new_folder(spark, "test")
    files = write_token_files(docs, folder, bpe_words.tokenizer_file(), end_id=2, frame_tokens=50)
    expected, start = {}, 0
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected[i] = (start, ids)
        start += len(ids)
    found = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_files(spark, folder).collect()}
    assert found == expected
    some = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_files(spark, folder, [3, 8]).collect()}
    assert some == {i: expected[i] for i in (3, 8)}
    # A changed byte is noticed.
    system, path = pafs.FileSystem.from_uri(files.orderBy("first_doc").first().file)
    data = bytearray(system.open_input_file(path).read())
    assert data.endswith(bytes.fromhex("b1ea928f"))  # the seek table is the last thing in a file
    data[15] ^= 0xFF
    with system.open_output_stream(path, compression=None) as out:
        out.write(bytes(data))
    with pytest.raises(Exception):
        read_token_files(spark, folder).collect()


def test_no_documents_make_no_token_files(spark, docs):
    folder = common.new_folder(spark, "test")
    write_token_files(empty(docs), folder, bpe_words.tokenizer_file(), end_id=2)
    assert read_token_files(spark, folder).count() == 0


def test_archives_round_trip(spark):
    # Made-up payloads, one of which looks like a record of its own.
    html = [None, "", "<p>é</p>", "x\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n", "<p>é</p>", "y" * 3_000_000]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    records = read_archives(spark, write_archives(pages, common.new_folder(spark, "test")))
    captures = {int(r.metadata.fields["page-id"]): r for r in assemble_captures(records).collect()}
    assert sorted(captures) == list(range(len(html)))
    for i, text in enumerate(html):
        row, first = captures[i], [h or "" for h in html].index(text or "")
        assert (row.payload_digest, row.payload_bytes) == (digest((text or "").encode()), len((text or "").encode()))
        assert row.record_type == ("response" if first == i else "revisit")
        assert row.refers_to == (None if first == i else captures[first].record_id)
        assert row.payload == ((text or "").encode() if first == i else None)
        assert row.n_request == 1 and row.request is not None


def test_recurring_lines_stay_in_their_first_document(spark):
    long = "the quick brown fox jumps over the lazy dog and runs away"
    texts = {1: f"{long}\nown line", 2: f"{long.replace('lazy', 'old')}\nother", 3: "Call 555 1234 for more now\nok", 4: "Call 555 9999 for more now",
             5: "ok", 6: None, 7: ""}
    rows = spark.createDataFrame([(i, t, 1) for i, t in texts.items()] + [(None, long, 1)], "doc_id long, text string, n_lines int")
    found = {r.doc_id: r.text for r in drop_recurring_lines(rows).collect()}
    assert found == {**texts, 2: "other", 4: "", None: long}
    assert drop_recurring_lines(rows.where("false")).count() == 0


def test_recurring_lines_may_differ_in_one_word_of_five(spark):
    words = [f"{a}{b}" for a in "abcd" for b in "vwxyz"]  # 20 words, so four may differ

    def changed(*places):
        return " ".join("other" if i in places else w for i, w in enumerate(words))

    texts = [changed(), changed(4, 17), changed(2, 7, 12, 19), changed(3, 6, 9, 12, 15), changed(0), "We met in old Rome", "We met in new Rome",
             "We met by new Bonn"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.n_dropped for r in drop_recurring_lines(rows).orderBy("doc_id").collect()] == [0, 1, 1, 0, 0, 0, 1, 0]


def test_every_dropped_line_is_like_one_that_stays(spark):
    random = np.random.default_rng(12)
    bases = [[f"{'abcdefghij'[i % 10]}{'xyz'[int(w) % 3]}{'klmnop'[int(w) // 3]}" for w in random.integers(0, 18, 10 + i % 4)] for i in range(60)]
    texts = []
    for _ in range(700):
        words = list(bases[int(random.integers(60))])
        for place in random.integers(0, len(words), int(random.integers(0, 4))):
            words[place] = f"new{'abcdefghijklmnop'[int(random.integers(16))]}"
        texts.append(" ".join(words))
    # Made up as well: each line is four words off the one before.
    chain = [" ".join("other" if 2 <= i < 2 + 4 * step else f"{'abcdefghijklmnopqrst'[i]}w" for i in range(20)) for step in range(5)]
    texts += chain
    rows = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, dropped_of string, lines string")
    found = {r.doc_id: r.n_dropped for r in drop_recurring_lines(rows).collect()}

    def like(a, b):
        a, b = a.split(), b.split()
        return len(a) == len(b) and sum(x != y for x, y in zip(a, b)) * 5 <= len(a)

    kept = [i for i in found if not found[i]]
    assert all(any(k < i and like(texts[i], texts[k]) for k in kept) for i in found if found[i])
    first = {t: i for i, t in reversed(list(enumerate(texts)))}
    assert all(found[i] for i, t in enumerate(texts) if first[t] < i)
    # Few lines stay although they are like an earlier one that stays.
    missed = [i for i in kept if any(k < i and texts[i].split()[:2] == texts[k].split()[:2] and like(texts[i], texts[k]) for k in kept)]
    assert len(missed) <= 0.1 * (len(found) - len(kept))
    assert found[700] == found[704] == 0 and found[701] == 1


def test_no_line_stays_that_is_like_an_earlier_template(spark):
    # Made up: lines of equal beginnings that are like one of 150 templates each, in one large and two small nodes.
    random, letters = np.random.default_rng(7), "abcdefghijklmnopqrst"
    bases = [["we", "give", *(f"{letters[int(w)]}x" for w in random.integers(0, 20, 10))] for _ in range(150)]
    bases += [["small", node, *(f"{letters[int(w)]}y" for w in random.integers(0, 20, 6))] for node in ("one", "two") for _ in range(12)]
    texts = []
    for _ in range(900):
        words = list(bases[int(random.integers(len(bases)))])
        for place in random.integers(2, len(words), int(random.integers(0, 3))):
            words[place] = f"{letters[int(random.integers(20))]}new"
        texts.append(" ".join(words))

    def like(a, b):
        a, b = a.split(), b.split()
        return a[:2] == b[:2] and len(a) == len(b) and sum(x != y for x, y in zip(a, b)) * 5 <= len(a)

    kept = []
    for i, text in enumerate(texts):
        if not any(like(text, texts[k]) for k in kept):
            kept.append(i)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in drop_recurring_lines(rows).where("n_dropped = 0").collect()) == kept


def test_pipeline_stages_pass_other_columns_and_unnamed_documents_through(spark, tmp_path):
    prose = [" ".join(f"{a}{b}{i}x" for a in "klmnop" for b in "aeiou") + f".\nSee part {i} of it." for i in range(6)]
    texts = prose + [prose[0], None, ""]
    columns = "doc_id long, text string, score string, n_lines string, n_dropped string, component_id string, contaminated string, n_chars long, `a b` string"
    rows = [(i, t, "own", "own", "own", "own", "own", 5, "own") for i, t in enumerate(texts)] + [(None, prose[1], *["own"] * 5, 5, "own")] * 2
    docs = spark.createDataFrame(rows, columns)
    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(6)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose[3])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    gone = {corpus_pipeline.drop_near_copies: {6, 8}, corpus_pipeline.drop_contaminated: {3}, corpus_pipeline.drop_known_lines: set()}
    for stage, ids in gone.items():
        found = stage(spark, docs, str(tmp_path)).collect()
        assert sorted(str(r.doc_id) for r in found) == sorted(str(i) for i in [*range(9), None, None] if i not in ids)
        assert {(r.score, r.n_lines, r.n_dropped, r.component_id, r.contaminated, r["a b"]) for r in found} == {("own",) * 6}
        assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0
    kept = corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and kept.where("doc_id is null").count() == 2 and kept.where("score <> 'own'").count() == 0
    assert corpus_pipeline.keep_good_quality(spark, docs.where("false"), str(tmp_path)).count() == 0
    encoded = corpus_pipeline.encode(spark, docs, str(tmp_path))
    assert sorted(r.text for r in encoded.collect()) == sorted(t or "" for t in [*texts, prose[1], prose[1]])
    assert corpus_pipeline.encode(spark, docs.where("false"), str(tmp_path)).count() == 0


def test_short_lines_go_when_many_documents_have_them(spark):
    texts = ["All rights reserved.\n\n}\nPage 1"] * 10 + ["Yes.\n\n}\nPage 2"] * 9
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.text for r in drop_recurring_lines(rows).orderBy("doc_id").collect()]
    assert found == texts[:1] + ["\n}"] * 9 + texts[10:]


def test_rows_of_figures_only_recur_if_they_are_equal(spark):
    texts = ["12 7 30 41 5", "13 8 31 42 6", "12 7 30 41 6", "12 7 30 41 5", "| 3 | 4 |", "| 5 | 6 |", "Rome 1 2 3 4", "Rome 1 2 3 5"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.n_dropped for r in drop_recurring_lines(rows).orderBy("doc_id").collect()] == [0, 0, 0, 1, 0, 0, 0, 0]


def test_quality_is_learned_from_lines(spark):
    good, bad = "A calm line of prose that reads well.\nAnd one more of it.", "BUY!! NOW!! $$$ ###\nBUY!! NOW!! $$$ ###"
    rows = [(i, bad if i % 4 == 0 else good) for i in range(80)] + [(80, None), (81, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'old' as score")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(60)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, fit_line_field(docs, labels)).collect()}
    assert all((scores[i] > 0.7) == (i % 4 != 0) for i in range(80))
    assert 0 <= scores[80] == scores[81] <= 1
    blank = score_quality(docs, fit_line_field(docs, labels.where("false"))).collect()
    assert {round(r.score, 6) for r in blank} == {0.5}


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_equals_brute_force(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    items = [(1, passage), (2, "short one"), (3, None), (4, "!!"), (5, passage), (6, "w3 " * 14)]
    texts = [passage, f"x {' '.join(passage.split()[2:16])} y", passage.replace("w9", "no"), "a SHORT, One! b", None, "", "w3 " * 40,
             f"{passage} {'z ' * 600}", "é " + passage + " short one"]
    found = contamination(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                          spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(texts)
    for row in found:
        words, hit, ids = plain_words(texts[row.doc_id]), set(), set()
        for item, text in items:
            own = plain_words(text)
            size = min(13, len(own))
            for at in range(len(own) - size + 1 if own else 0):
                for place in range(len(words) - size + 1):
                    if words[place:place + size] == own[at:at + size]:
                        hit |= set(range(place, place + size))
                        ids.add(str(item))
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(ids))
        assert row.contaminated == (bool(hit) and 20 * len(hit) >= len(words))


def test_proximity_finds_changed_passages(spark):
    items = word_items(spark.createDataFrame([(1, "alpha beta gamma delta epsilon")], "item_id long, text string"))
    texts = ["alpha new beta gamma delta epsilon", "epsilon delta " + "x " * 20 + "gamma beta alpha", "alpha"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    terms = item_terms(items)
    assert [r.doc_id for r in proximity_matches(index_terms(docs, terms), items, terms).collect()] == [0]


def test_licenses_are_found_in_place(spark):
    notice = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
              "associated documentation files (the “Software”), to deal in the Software without restriction")
    texts = ["Released under the MIT License. Under the MIT license!", notice.replace("“", '"').replace("”", '"'), "CC BY-NC and Apache License, Version 2.0",
             "under the license of MIT", None, ""]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_references, r.first_word, r.last_word, r.reference_labels, r.labels) for r in rows] == [
        (2, 1, 5, ["mit"], ["mit"]), (0, None, None, [], ["mit"]), (2, 0, 4, ["apache-2", "cc-by-nc"], ["apache-2", "cc-by-nc"]),
        (0, None, None, [], []), (0, None, None, [], []), (0, None, None, [], [])]


def test_licenses_are_found_however_they_are_written(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
           "(the {}), to deal in the Software without restriction, including without limitation the rights to use")
    gnu = ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
           "published by the Free Software Foundation")
    texts = {mit.format(name): ["mit"] for name in ('"Software"', "“Software”", "„Software“", "«Software»", "Software")}
    texts |= {"# SPDX-License-Identifier: MIT": ["mit"], "// spdx-license-identifier: LGPL-2.1-or-later": ["lgpl"], gnu: ["lgpl"],
              "// SPDX-License-Identifier: Apache-2.0\ncode": ["apache-2"], "SPDX-License-Identifier:": [], "software and associated": []}
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in rows} == dict(enumerate(texts.values()))


def test_license_labels_equal_brute_force(spark):
    phrases = license_phrases(spark).collect()
    random, parts = np.random.default_rng(3), [p.phrase for p in phrases] + ["the", "license", "software free", "under the terms of the"]
    texts = [" ".join(parts[int(i)] for i in random.integers(0, len(parts), 4)) for _ in range(150)]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        words, found = plain_words(texts[row.doc_id]), set()
        starts = {p: [i for i in range(len(words)) if words[i:i + len(own)] == own] for p in phrases if (own := plain_words(p.phrase))}
        for notice in {p.notice for p in phrases}:
            own = [p for p in phrases if p.notice == notice]
            offsets = [{i - p.at for p in own if p.at == at for i in starts[p]} for at in {p.at for p in own}]
            # Within half the band all phrases belong together, beyond all of it none do.
            near = any(all(any(abs(i - base) <= 5 for i in places) for places in offsets) for base in set().union(*offsets))
            far = any(all(any(abs(i - base) <= 10 for i in places) for places in offsets) for base in set().union(*offsets))
            assert not near or own[0].label in row.labels, (texts[row.doc_id], own[0].label)
            found |= {own[0].label} if far else set()
        assert set(row.labels) <= found


def test_page_text_keeps_parts_of_an_article_that_are_named_after_its_subject(spark):
    # Made-up articles; ids as site generators make them from headings.
    kept = ['<h2 id="search-in-trees">Search in trees</h2><p>One and two.</p>', '<section id="related-work"><p>One and two.</p></section>',
            '<p class="share-price">One and two.</p>', "<p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> hold.</p>"]
    gone = ['<div class="share-buttons"><p>Send</p></div>', '<section class="comments-list"><p>I do not agree.</p></section>', '<div id="related-posts"><p>More</p></div>']
    pages = [f"<article><h1>Title</h1><p>Zero.</p>{part}</article>" for part in kept + gone]
    rows = spark.createDataFrame([(i, "u", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    found = [r.text.removeprefix("Title\n\nZero.").strip() for r in extract_text(rows).orderBy("page_id").collect()]
    assert found == ["Search in trees\n\nOne and two.", "One and two.", "One and two.", "Let x=2 hold.", "", "", ""]


def test_page_text_leaves_out_what_stands_around(spark):
    # A made-up page with every kind of part around an article.
    page = ('<title>t</title><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies on this page</div><article><h1>Title</h1>'
            '<p>One &amp; two<br>three<script>var a = "</p>";</script></p><p>Last.</p><form>Your mail</form></article>'
            '<div id="comments"><p>I do not agree with any of this at all, and here is why.</p></div><aside>More</aside><footer>Imprint</footer>')
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p")], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_text(rows).collect()} == {1: "Title\n\nOne & two three\n\nLast.", 2: "", 3: "", 4: ""}


def test_page_text_keeps_articles_whose_containers_name_other_parts(spark):
    # Made-up pages.
    text = "<h1>Title</h1><p>One and two and three.</p>"
    pages = [f'<body class="no-sidebar"><article>{text}</article></body>', f'<article class="post comments-open">{text}</article>',
             f'<body class="search"><main id="reader">{text}</main>', f'<div class="content-sidebar"><article>{text}</article><div class="share">Send</div></div>',
             f'<article>{text}</article><div id="comments"><article class="comment"><p>I do not agree.</p></article></div>']
    rows = spark.createDataFrame([(i, "u", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    assert {r.text for r in extract_text(rows).collect()} == {"Title\n\nOne and two and three."}


def test_page_text_needs_no_end_of_the_head(spark):
    # Made-up pages.
    head, text = "<html><head><title>t</title><meta charset='utf-8'><script>var a</script>", "<article><p>One and two.</p></article>"
    pages = [f"{head}<body>{text}", f"{head}\n{text}", f"{head}<noscript><iframe>x</iframe></noscript></head><body>{text}", f"{head}<noscript><body>{text}"]
    rows = spark.createDataFrame([(i, "u", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    assert [r.text for r in extract_text(rows).collect()] == ["One and two."] * 4
