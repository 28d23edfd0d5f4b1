"""Corpus operators on small made-up rows, odd ones included."""

import itertools
import os
import random
import re
import textwrap
import time
import tracemalloc
import uuid
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from scopelens.llm import (archive, extraction, licences, packing, pseudonyms, quality_classifier, quality_rules,
                           sharding, similarity_join, tiling)
from scopelens.llm.components import connected_components
from scopelens.llm.html_blocks import leaf_blocks
from scopelens.llm.page_samples import labelled_page
from scopelens.sources.tables import new_work_dir

DOCUMENT = "doc_id long, text string, lang string, component_id string, shard string"


def documents(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, "x", "y") for i, t in enumerate(texts)], DOCUMENT)


def made_up_words(rng, n):
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n)]


# Odd texts: null, empty, blank, one word, repeated rows, one very long text.
ODD = [None, "", " \n\t", "word", "word", "a b c d", "é " * 30, "long text " * 30_000]


def brute_stats(text):
    words = [w for w in re.split(r"[ \t-\r]+", text or "") if w]
    runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\r\v\f")]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


def test_text_statistics_equal_plain_python():
    rng = random.Random(1)
    texts = ODD[:-1] + [" ".join(rng.choices(["a", "é#", "b\nb", "c |", "\n\n"], k=n)) for n in range(0, 60, 3)]
    for text in texts:
        assert tuple(quality_rules.text_stats(text)) == brute_stats(text), repr(text)


def labelled(spark, rng):
    """Good texts are plain words, bad ones carry a mark after each word."""
    texts = [" ".join(w + "##" * (i % 4 == 0) for w in made_up_words(rng, 40)) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(240)], "doc_id long, quality int, toxic int")
    return documents(spark, texts + ODD), labels


def test_quality_rules_keep_good_texts(spark):
    docs, labels = labelled(spark, random.Random(2))
    rows = {r["doc_id"]: r for r in quality_rules.apply_quality_rules(docs, labels).collect()}
    assert len(rows) == docs.count()
    assert all(rows[i]["kept"] == (i % 4 > 0) for i in range(240))
    assert all(rows[240 + i]["base_failed"] and not rows[240 + i]["kept"] for i in range(len(ODD)))


def test_quality_classifier_on_held_out_rows(spark):
    docs, labels = labelled(spark, random.Random(3))
    model = quality_classifier.train(docs, labels)
    rows = quality_classifier.score_documents(docs, model).collect()
    assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    unseen = [r for r in rows if r["held_out"] and r["doc_id"] < 240]
    assert unseen and all(r["predicted"] == (r["doc_id"] % 4 > 0) for r in unseen)
    kept = quality_classifier.accepted(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(r["predicted"] for r in rows)


def test_classifiers_without_labels(spark):
    docs, none = documents(spark, ["some text"]), spark.createDataFrame([], "doc_id long, quality int")
    assert quality_classifier.score_documents(docs, quality_classifier.train(docs, none)).first()["score"] == 0.5
    assert quality_rules.apply_quality_rules(docs.limit(0), none).count() == 0


def brute_classes(texts):
    sets = []
    for text in texts:
        words = [w for w in re.split(r"[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    first = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                first[a] = first[b] = min(first[a], first[b])
    return {i: (len(sets[i]), first[i]) for i in range(len(texts))}


def test_similar_documents_equal_brute_force(spark):
    rng = random.Random(4)
    line, texts = made_up_words(rng, 12), list(ODD)
    for _ in range(12):  # groups of near copies around the threshold, all with one common line
        base = made_up_words(rng, rng.choice((6, 30, 90)))
        for _ in range(5):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy + (line if rng.random() < 0.7 else [])))
    found = similarity_join.similar_documents(documents(spark, texts), new_work_dir(spark, "test")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_classes(texts)


def test_similar_documents_of_an_empty_table(spark):
    assert similarity_join.similar_documents(documents(spark, ["a"]).limit(0), new_work_dir(spark, "test")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_pages_equal_their_labels():
    rng, model, wrong, blocks = random.Random(99), extraction.train(), 0, 0
    for _ in range(100):  # pages that the model has not seen
        page, labels = labelled_page(rng)
        found = extraction.viterbi(model.scores(leaf_blocks(page)), model.moves)
        wrong, blocks = wrong + sum(a != b for a, b in zip(found, labels)), blocks + len(labels)
    assert wrong / blocks < 0.03


def test_extraction_of_odd_pages(spark):
    pages = [None, "", "<nav><a href='/'>Home</a></nav>", "<article><p>One &amp;\n two<p>Three.</article>",
             "<article><script>var t='</p>';</script><p>Whole text.</p><!-- <p>no</p> --></article><footer>x</footer>"]
    df = spark.createDataFrame([(i, "u", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extraction.extract_pages(df).collect()}
    assert found == {0: "", 1: "", 2: "", 3: "One & two\n\nThree.", 4: "Whole text."}


def test_extraction_from_ordinary_layouts(spark):
    text = [f"Sentence number {i} of this article tells a little more about the story." for i in range(5)]
    article = "<h1>The title</h1>" + "".join(f"<p>{t}</p>" for t in text)
    top, bottom = '<nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>', "<footer><p>© Example</p></footer>"
    layouts = ['<body class="comments-open">{}<article>{}</article>{}</body>', '<body>{}<div class="with-header"><article>{}</article></div>{}',
               '{}<div class="prose">{}</div>{}', '{}<section class="markdown">{}</section>{}', "<table><tr><td>{}<td>{}</table>{}",
               '<div id="sidebar-layout">{}<main>{}<footer><p>Posted by Ann</p></footer></main>{}</div>']
    pages = [layout.format(top, article, bottom) for layout in layouts]
    df = spark.createDataFrame([(i, "u", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    for r in extraction.extract_pages(df).collect():
        assert r["text"].split("\n\n") == ["The title", *text], pages[r["page_id"]]
    assert extraction.extract_pages(df.limit(0)).collect() == []


@pytest.mark.parametrize("tag", ["<img alt='Bob's dog'>", "<br \">", "<a title=it's>", "<img alt=\"5\" wide\" src=x>",
                                 "<img title = 'a > b'>", "<a href=/x/?q='>"])
def test_stray_quotes_swallow_no_text(tag):
    page = f"<article><p>{tag}Text they don't want to lose.</p><p class=\"end\">More.</p></article>"
    assert [b.text for b in leaf_blocks(page)] == ["Text they don't want to lose.", "More."]


def test_value_that_never_ends():
    assert [b.text for b in leaf_blocks("<p><img alt='never closed>Text.</p>")] == ["Text."]


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(5)
    for n in range(1, 7):
        scores, moves = rng.normal(size=(n, 2)), rng.normal(size=(2, 2))
        total = lambda p: sum(scores[i, y] for i, y in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:]))
        assert tuple(extraction.viterbi(scores, moves)) == max(itertools.product((0, 1), repeat=n), key=total)


def test_reordered_benchmark_passages_are_found(spark):
    rng = random.Random(6)
    items = [made_up_words(rng, 30) for _ in range(3)] + [["only", "two"]]
    other = made_up_words(rng, 50)
    moved = items[0][15:] + other[:20] + items[0][:15]
    texts = [" ".join(moved).upper(), " ".join(other + items[1][:12]), " ".join(other), "x only two y", *ODD]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(9, None), (10, "")],
                                      "item_id long, text string")
    docs = documents(spark, texts)
    for block in (1, 1 << 20):  # one item a block, all in one
        found = tiling.find_contamination(docs, benchmark, block_bytes=block).collect()
        assert {(r["doc_id"], r["item_id"], r["tiles"]) for r in found} == {(0, 0, 2), (3, 3, 1)}
    assert tiling.without_contaminated(docs, benchmark).count() == docs.count() - 2


def test_archive_round_trip(spark):
    same = "é" * 600
    html = [None, "", "short", "short", same, same, same, "other " * 300]
    pages = spark.createDataFrame([(i, "http://a\r\nb" if i else None, h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    folder = new_work_dir(spark, "test")
    archive.write_archive(pages, folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == len({h or "" for h in html})
    found = {r["page_id"]: r for r in archive.read_archive(spark, folder).collect()}
    assert {i: bytes(r["payload"]).decode() for i, r in found.items()} == {i: h or "" for i, h in enumerate(html)}
    assert {i: r["refers_to"] for i, r in found.items() if r["record_type"] == "revisit"} == {4: 6, 5: 6}


def test_archive_of_repeated_and_unnumbered_pages(spark):
    rows = [(1, "a", "x" * 2000)] * 5 + [(None, "b", "only here"), (None, "c", "y" * 2000), (None, "d", "x" * 2000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = new_work_dir(spark, "test")
    archive.write_archive(pages, folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == 3
    found = archive.read_archive(spark, folder).collect()
    assert Counter((r["page_id"], r["url"], bytes(r["payload"]).decode()) for r in found) == Counter(rows)
    assert {(r["url"], r["record_type"], r["refers_to"]) for r in found} == {
        ("a", "response", None), ("b", "response", None), ("c", "response", None), ("d", "revisit", 1)}


def test_near_duplicates_without_or_with_repeated_ids(spark):
    rng = random.Random(8)
    one, two, three, four = (" ".join(made_up_words(rng, 30)) for _ in range(4))
    rows = [(None, one), (None, one), (None, two), (None, None), (5, two), (7, three), (9, four), (9, four + " more")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows + [(7, three)] * 50], "doc_id long, text string, lang string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    found = kept.collect()
    assert kept.columns == docs.columns and len({r["doc_id"] for r in found} - {None}) == len(found)
    assert Counter(r["text"] for r in found) == Counter([one, None, two, three, four + " more"])
    assert {r["doc_id"] for r in found if r["doc_id"] < 2 ** 62} == {5, 7, 9}


@pytest.mark.parametrize("capacity", [16, 100])
def test_window_plan_uses_every_piece_once(capacity):
    rng = random.Random(capacity)
    counts = Counter(rng.randint(1, capacity) for _ in range(500))
    used, windows = Counter(), Counter()
    for length, first, end, window, each, _ in packing.plan_windows(counts, capacity):
        assert first == used[length]
        used[length] = end
        for k in range((end - first) // each):
            windows[window + k] += each * length
    assert used == counts and max(windows.values()) <= capacity
    assert sum(windows.values()) / (len(windows) * capacity) > 0.95


def test_fullest_equals_trying_all_subsets():
    rng = random.Random(7)
    for _ in range(60):
        counts, capacity = Counter(rng.randint(1, 9) for _ in range(7)), rng.randint(1, 30)
        chosen = packing.fullest(counts, capacity)
        sums = {sum(s) for n in range(8) for s in itertools.combinations(list(counts.elements()), n)}
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= capacity)
        assert not chosen - counts


def test_packed_pieces_hold_all_tokens(spark):
    from tokenizers import Tokenizer
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ODD + ["Two  spaces, a\n\nbreak and it's 42!", " leading", "trailing ", "one\ntwo three",
                   "a <|endoftext|> b", "<|endoftext|>x<|endoftext|>  y"]
    rows = packing.packed_documents(documents(spark, texts), new_work_dir(spark, "test")).collect()
    for i, text in enumerate(texts):
        ids = np.array(known.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        assert sum(r["length"] for r in own) == len(ids) == own[0]["doc_tokens"]
        for r in own:
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes())
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in rows)
    for _, group in itertools.groupby(places, key=lambda p: p[0]):
        end = 0
        for _, offset, length in group:
            assert offset == end
            end += length
        assert end <= 1024


def greedy_tiles(a, b, least):
    """Longest free common runs first, by comparing all places."""
    free_a, free_b, covered = [True] * len(a), [True] * len(b), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                k = 0
                while i + k < len(a) and j + k < len(b) and a[i + k] == b[j + k] and free_a[i + k] and free_b[j + k]:
                    k += 1
                best = max(best, (k, -i, -j))
        k, i, j = best[0], -best[1], -best[2]
        if k < least:
            return covered
        free_a[i:i + k], free_b[j:j + k], covered = [False] * k, [False] * k, covered + k


@pytest.mark.parametrize("hits", [7, 1 << 20])
def test_tiles_equal_a_plain_search(monkeypatch, hits):
    monkeypatch.setattr(tiling._common_runs, "__defaults__", (hits,))
    rng = np.random.default_rng(8)
    for _ in range(60):
        part = rng.integers(0, 9, 12)
        a = np.concatenate([rng.integers(0, 9, 5), part[6:], rng.integers(0, 9, 4), part[:6], [3] * 5]).astype(np.uint64) << np.uint64(9)
        b = np.concatenate([part, [3] * 7]).astype(np.uint64) << np.uint64(9)
        tiles = tiling.tile(a, b, 3)
        assert all((a[i:i + k] == b[j:j + k]).all() and k >= 3 for i, j, k in tiles)
        places = [j + x for _, j, k in tiles for x in range(k)]
        assert len(places) == len(set(places))
        assert abs(len(places) - greedy_tiles(a.tolist(), b.tolist(), 3)) <= 2  # ties may part runs otherwise


def test_repeated_words_take_bounded_memory():
    a, b = np.full(200_000, 7, dtype=np.uint64), np.append(np.full(1023, 7), [1, 2]).astype(np.uint64)
    tracemalloc.start()
    assert sum(k for *_, k in tiling.tile(a, b)) == 1023
    assert tracemalloc.get_traced_memory()[1] < 400e6
    tracemalloc.stop()


def test_licence_notices(spark):
    texts = ["Text.\nReleased under the MIT License.\nMore", "the  licensed UNDER the apache license version 2.0",
             "a licence to print money", *ODD]
    found = licences.find_licences(documents(spark, texts)).collect()
    assert [(r["doc_id"], r["licence"], r["line"]) for r in sorted(found)] == [(0, "MIT", 1), (1, "Apache-2.0", 0)]


@pytest.mark.parametrize("text,licence", [
    ("Code is MIT licensed.", "MIT"), ("licensed under GPLv3", "GPL-3.0-only"), ("This library is licensed under GPLv3.", "GPL-3.0-only"),
    ("Use it under the terms of the MIT license.", "MIT"), ("Dual licensed under MIT and Apache-2.0.", "MIT OR Apache-2.0"),
    ("This Font Software is licensed under the SIL Open Font License, Version 1.1.", "OFL-1.1"),
    ("The driver is licensed under state law.", None), ("MIT researchers licensed the code to a company.", None),
    ("Under the terms of the contract, he left.", None)])
def test_short_licence_notices(text, licence):
    assert [n[0] for n in licences.Scanner().scan(text)] == ([licence] if licence else [])


def test_copied_items_with_other_punctuation_are_found():
    words = "which of these rivers flows through the old town before it meets the sea near harbour".split()
    item = tiling.TestItems([(1, " ".join(words) + "?")])
    copy = " ".join(w + "," * (i % 4 == 3) for i, w in enumerate(words))
    assert [hit[0] for hit in item.matches(f"Intro. \"{copy.upper()}\" End.", 0.9)] == [1]
    assert not list(item.matches("?! ... ,,, --", 0.1)) and not list(tiling.TestItems([(1, "?!")]).matches("?!", 0.1))


def test_licence_lines_of_stored_documents(spark, tables_small):
    lines = {line for r in spark.read.parquet(f"{tables_small}/documents.parquet").select("text").collect()
             for line in (r["text"] or "").split("\n") if re.search(r"\b(licen[sc]ed|released) under\b", line, re.I)}
    scanner = licences.Scanner()
    assert lines and all(len(list(scanner.scan(line))) == 1 for line in lines | {"Licensed under CC BY-NC 4.0."})


def test_named_licences_are_told_apart():
    scanner = licences.Scanner()
    for licence, names in licences.NAMES.items():
        for name in names:
            assert [n[0] for n in scanner.scan(f"Licensed under {name}.")] == [licence]
    assert not list(scanner.scan("This project is licensed under the terms of the Foo License."))
    assert not list(scanner.scan("Licensed under the Apache License, Version 1.1."))


def test_licence_notices_wrapped_over_lines(spark):
    texts, expected = [], []
    for mark, (licence, passage) in itertools.product(["", "# ", " * ", "// ", "dnl "], licences.PASSAGES):
        lines = textwrap.wrap(passage, 60)
        texts.append("\n".join(["Some words first.", "", *(mark + line for line in lines), "", "int main() {}"]))
        expected.append((len(expected), licence, 2, len(lines)))
    found = licences.find_licences(documents(spark, texts)).collect()
    assert sorted((r["doc_id"], r["licence"], r["line"], r["passage"].count("\n") + 1) for r in found) == expected


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data; 4111 1111 1111 1111 is the customary test card number.
    texts = ["card 4111111111111111, again 4111 1111 1111 1111, order 4111111111111112", "mail ann.b@mail.example x",
             "+1 (212) 555-0100 or 212-555-0100", "ip 10.0.0.1, not 10.0.0.300", "born 1984-02-29 not 1984-02-31",
             "123-45-6789", "token = \"0123456789abcdef\"", *ODD]
    docs = documents(spark, texts)
    out = {r["doc_id"]: r["text"] for r in pseudonyms.pseudonymise(docs, "key").collect()}
    digits = lambda s: re.sub(r"\D", "", s)
    solid, spaced, order = re.fullmatch(r"card (\d{16}), again ((?:\d{4} ){3}\d{4}), order (\d{16})", out[0]).groups()
    assert solid == digits(spaced) != "4111111111111111" and order == "4111111111111112"
    luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(solid)))
    assert luhn % 10 == 0
    assert re.fullmatch(r"mail \w{5}@mail\.example x", out[1]) and "ann" not in out[1]
    a, b = re.fullmatch(r"\+1 (\(\d{3}\) \d{3}-\d{4}) or (\d{3}-\d{3}-\d{4})", out[2]).groups()
    assert digits(a) == digits(b) != "2125550100"
    assert out[3].endswith("not 10.0.0.300") and "10.0.0.1," not in out[3]
    assert re.fullmatch(r"born \d{4}-\d\d-\d\d not 1984-02-31", out[4]) and "02-29" not in out[4]
    assert re.fullmatch(r"\d{3}-\d\d-\d{4}", out[5]) and out[5] != texts[5]
    assert re.fullmatch(r'token = "[0-9a-f]{16}"', out[6]) and out[6] != texts[6]
    assert [out[7 + i] for i in range(len(ODD))] == ODD


def test_pseudonyms_of_all_spellings(spark):
    # Made-up credentials, dates and phone numbers.
    kinds = {"TOKEN = \"{}\"": "abcdefgh12345678", "API_KEY={}": "abcdefgh12345678", "Password: {}": "1234567890123456",
             "'secret': '{}'": "1985-03-25", "born {}": "03/25/1985", "on {}.": "25/03/1985", "in {}": "1901-02-03",
             "of {}": "31.12.2099", "call {} now": "+44 20 7946 0958", "tel. {}": "+49 (0)30 1234567", "or {}": "+35312345678"}
    texts = [frame.format(value) for frame, value in kinds.items()]
    out = {r["doc_id"]: r["text"] for r in pseudonyms.pseudonymise(documents(spark, texts), "key").collect()}
    for i, (frame, value) in enumerate(kinds.items()):
        before, after = frame.split("{}")
        made = out[i][len(before):len(out[i]) - len(after)]
        assert out[i] == frame.format(made) and len(made) == len(value) and made != value
        if i > 3:
            assert re.sub(r"\d", "0", made) == re.sub(r"\d", "0", value)
    assert out[8].startswith("call +44 ") and out[10].startswith("or +353")


def test_accounts_and_written_dates(spark):
    # Made-up texts; the account numbers are customary examples with valid check digits.
    texts = ["to DE89 3704 0044 0532 0130 00.", "GB82WEST12345698765432", "DE88370400440532013000", "on 12 March 1985", "on March 2, 1985",
             "the secret: happiness", "release v1.2.3.4", "the token: generosity", "Maybe 31 February 2020"]
    out = [r["text"] for r in sorted(pseudonyms.pseudonymise(documents(spark, texts), "key").collect())]
    for old, new in zip(texts[:2], out):
        assert new != old and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", old)
        solid = re.search("[A-Z]{2}[0-9][A-Z0-9 ]+", new)[0].replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in solid[4:] + solid[:4])) % 97 == 1
    assert re.fullmatch(r"on \d\d? [A-Z][a-z]+ (19|20)\d\d", out[3]) and out[3] != texts[3]
    assert re.fullmatch(r"on [A-Z][a-z]+ \d\d?, (19|20)\d\d", out[4]) and out[4] != texts[4]
    assert out[2] == texts[2] and out[5:] == texts[5:]


def test_texts_without_spaces_take_linear_time(spark):
    texts = ["a" * 1_000_000, "x@" + "a." * 20_000 + "a", "1" * 300_000, "a.b-" * 200_000, "é1" * 100_000 + "@", "password=" + "z" * 500_000]
    start = time.time()
    out = [r["text"] for r in sorted(pseudonyms.pseudonymise(documents(spark, texts), "key").collect())]
    assert time.time() - start < 60
    assert out[0] == texts[0] and out[1] != texts[1] and out[2:5] == texts[2:5]
    assert len(out[5]) == len(texts[5]) and "zzzz" not in out[5]
    assert pseudonyms.pseudonymise(documents(spark, []), "key").collect() == []


def test_month_first_dates_stay_apart(spark):
    days = [f"{m:02}/{d}/{y}" for m in range(1, 13) for d in range(13, 29) for y in (1900, 1985, 2099)]
    made = [r["text"] for r in pseudonyms.pseudonymise(documents(spark, days), "key").collect()]
    assert len(set(made)) == len(days)
    assert all(int(t[:2]) <= 12 < int(t[3:5]) for t in made)


def test_permutation_hits_every_value_once(spark):
    from pyspark.sql import functions as F
    moved = spark.range(77).select(pseudonyms.permute(F.col("id") % 7, F.floor(F.col("id") / 7), 7, 11, "t", "k").alias("m"))
    assert {tuple(r["m"]) for r in moved.collect()} == {(a, b) for a in range(7) for b in range(11)}


def test_shards_differ_by_one_row_and_move_little(spark):
    docs = documents(spark, ODD + [f"text {i}" for i in range(995)])
    rows = sharding.document_shards(docs).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert len(rows) == docs.count() and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows}[0] == (1, 0)
    before = {r["doc_id"]: r["shard"] for r in rows}
    grown = sharding.assign_shards(docs, "doc_id", 9).collect()
    assert sum(before[r["doc_id"]] != r["shard"] for r in grown) < 0.5 * len(grown)
    assert sharding.document_shards(docs.limit(0)).count() == 0
