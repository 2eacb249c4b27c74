"""Text operators against brute-force versions. All rows are made up for the tests."""

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from cliplake.llm import (
    decontaminate,
    license_scan,
    line_quality,
    main_text,
    mixing_lm,
    near_dedup,
    pieces,
    repeats,
    url_filter,
    warc,
)
from cliplake.sources import fs

DOCS = "doc_id long, text string, n_words string, base string"
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
SPACED = re.compile("[^\x20\x09-\x0d]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abdeilnorstué", k=draw.randint(2, 9))) for _ in range(words))


def documents():
    """Odd rows: NULLs, empty and very long texts, ties, repeated rows, clashing columns."""
    base = prose(1, 120)
    near = base.split()
    near[60] = "changed"
    texts = [base, base, " ".join(near), None, "", " \n\t ", "one", "two words", prose(2, 60) + "\n" + base, "ab " * 300]
    texts += ["Released under the MIT License.\nMIT License", "Licensed under CC BY-NC 4.0", "ÉCOLE 😀 " * 40, prose(3, 30_000)]
    texts += [f"{prose(4, 20)} {prose(99, 25)} tail", prose(99, 25), prose(99, 4), "menu | a | b | c | d\n" + prose(5, 80)]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    return rows + [rows[0], (None, base, None, None), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), DOCS)


def by_id(df, *columns):
    return sorted((tuple(r[c] for c in ("doc_id", *columns)) for r in df.collect()), key=repr)


def test_license_places_and_labels(docs):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    expected = []
    for doc_id, text, *_ in documents():
        words = WORD.findall((text or "").translate(LOWER))
        places = [(i, n) for i in range(len(words)) for p, n in phrases.items() if tuple(words[i : i + len(p)]) == p]
        at = [i for i, _ in places]
        names = ",".join(sorted({n for _, n in places}))
        expected.append((doc_id, len(words), len(at), min(at, default=None), max(at, default=None), names))
    found = license_scan.scan_licenses(docs)
    assert by_id(found, "n_words", "n_base", "first_word", "last_word", "base_labels") == sorted(expected, key=repr)
    assert {r.doc_id: r.labels for r in found.where("labels <> ''").collect()} == {10: "mit", 11: "cc-by-nc"}


def test_wrapped_license_notices(spark):
    texts = {
        "bsd": """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions
# are met:""",
        "isc": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that""",
        "mit": """Permission is hereby granted, free of charge, to any person obtaining a
copy of this software and associated documentation files""",
        "gpl": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU""",
        "": "Redistribution of income in binary forms\n" + "\n".join(prose(k, 12) for k in range(9)) + "\nuse and source, with or without modification, are permitted",
    }
    found = license_scan.scan_licenses(spark.createDataFrame(list(texts.items()), "label string, text string"))
    assert {r.label: r.labels for r in found.collect()} == {label: label for label in texts}


def test_the_most_specific_license_is_named(spark):
    """Labels by text; restrictive terms must never be read as a free licence."""
    scattered = " ".join(f"{word} {prose(k, 12)}" for k, word in enumerate("released under the MIT terms and license".split()))
    texts = {
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
        "Creative Commons Attribution-Non-Commercial-Share-Alike 3.0": "cc-by-nc-sa",
        "Creative Commons\nAttribution-ShareAlike 4.0": "cc-by-sa",
        "Photos: CC BY-NC-SA 4.0": "cc-by-nc-sa",
        "CC BY 4.0": "cc-by",
        f"Text is CC BY 4.0. {prose(1, 30)} Images are CC BY-NC 4.0": "cc-by,cc-by-nc",
        scattered: "",
    }
    rows = spark.createDataFrame([(t, "own", "own") for t in texts], "text string, _spaced string, best string")
    found = license_scan.scan_licenses(rows).collect()
    assert {r.text: r.labels for r in found} == texts
    assert {(r._spaced, r.best) for r in found} == {("own", "own")}


@pytest.mark.parametrize("block_bytes", [1 << 22, 300])
def test_leaks_match_brute_force(spark, docs, block_bytes):
    items = [(1, prose(99, 25)), (2, "two words"), (3, ""), (4, None), (5, prose(77, 30)), (1, prose(99, 25))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for name, text in items:
        words = WORD.findall((text or "").translate(LOWER))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(name))
    expected = []
    for doc_id, text, *_ in documents():
        words, hit, names = WORD.findall((text or "").translate(LOWER)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    names |= found
        expected.append((doc_id, len(words), len(hit), sorted(names)))
    found = decontaminate.find_leaks(docs, benchmark, block_bytes=block_bytes)
    n_hit = F.aggregate("hit_spans", F.lit(0), lambda n, s: n + s["last"] - s["first"] + 1)
    assert by_id(found.withColumn("n_hit", n_hit), "n_words", "n_hit", "hit_items") == sorted(expected, key=repr)
    cleaned = {r.doc_id: r.text for r in decontaminate.remove_leaks(found).collect()}
    assert cleaned[14] == f"{prose(4, 20)}  tail" and cleaned[0] == prose(1, 120)


def test_near_copies_match_brute_force(docs):
    sets = {}
    for doc_id, text, *_ in documents():
        w = SPACED.findall((text or "").translate(LOWER))
        if doc_id is not None:
            sets[doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = near_dedup.link_near_copies(docs)
    known = found.where("doc_id IS NOT NULL")
    expected = [(i, len(sets[i]), component[i], component[i] == i) for i, *_ in documents() if i is not None]
    assert by_id(known, "n_shingles", "component_id", "kept") == sorted(expected, key=repr)
    assert [(r.component_id, r.kept) for r in found.where("doc_id IS NULL").collect()] == [(None, True)] * 2


def test_near_copies_are_found_among_barely_similar_documents(spark):
    """All texts share a template and are 83 % alike; each has one partner at 89 %."""
    template, rows = prose(7, 100), []
    for i in range(400):
        own = prose(1000 + i // 2, 4) + " " + prose(2000 + i, 6)
        rows.append((i, f"{template} {own}"))
    found = near_dedup.link_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert by_id(found, "component_id") == sorted(((i, i - i % 2) for i, _ in rows), key=repr)


def test_corpus_keeps_one_of_two_documents_that_are_83_percent_alike(spark):
    rows = [(i, f"{prose(7, 100)} {prose(20 + i, 10)}") for i in range(2)]
    left = corpus_pipeline.near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert by_id(left) == [(0,)]


def test_pieces_equal_the_library_and_tile_the_text(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in pieces.decode_pieces(pieces.encode_pieces(docs, path), path).collect():
        text = row.text or ""
        assert row.ids == library.encode(text, add_eos=True)
        assert row.decoded == library.decode(row.ids)
        assert row.ends == sorted(row.ends) and row.ends[-1] == len(text.encode())


def test_pieces_keep_spaces_and_offsets():
    with open(pieces.default_model(), "rb") as file:
        encoder = pieces.Encoder(file.read())
    texts = [" ", "  ", "a  b ", "▁▁a", "\n\n x", "é 😀", "</s>"]
    offsets, ids, ends = encoder.encode(texts)
    for k, text in enumerate(texts):
        own = slice(offsets[k], offsets[k + 1])
        assert ids[own].tolist() == encoder.library.encode(text, add_eos=True), text
        assert ends[own][-1] == len(text.encode()), text


def test_encoder_forgets_long_parts(monkeypatch):
    monkeypatch.setattr(pieces, "CACHED_CHARACTERS", 1000)
    with open(pieces.default_model(), "rb") as file:
        encoder = pieces.Encoder(file.read())
    for k in range(5):
        text = chr(0x4E00 + k) * 900
        _, ids, _ = encoder.encode([text])
        assert ids.tolist() == [*encoder.library.encode(text), encoder.end]
        assert encoder.characters <= 1900


def test_character_map_takes_the_longest_prefix():
    from sentencepiece import sentencepiece_model_pb2 as proto

    normaliser = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = proto.ModelProto.FromString(normaliser.serialized_model_proto()).normalizer_spec
    table = pieces.CharacterMap(spec.precompiled_charsmap)
    for text in ("ﬁne ①②", "Ａbc ½", "é ｶﾞ"):
        mapped, origin = table.normalise(text)
        assert "▁" + mapped.replace(" ", "▁") == normaliser.normalize(text)
        assert len(origin) == len(mapped.encode()) + 1 and origin == sorted(origin)


def test_main_text_leaves_the_page_around_it(spark):
    page = (
        "<html><head><title>t</title><script>x('<p>no</p>')</script></head><body><nav><a href=/>Home</a></nav>"
        "<div class='cookie notice'>We use cookies</div><article><h1>A &amp; B</h1><p>Some <b>bold</b>\n text.<p>More</article>"
        "<aside>Related things</aside><div class=comments><p>Nice!</p></div><footer>&copy; us</footer></body></html>"
    )
    rows = [(1, page), (2, None), (3, ""), (4, "<nav><a href=x>only menu</a></nav>"), (1, page), (5, f"<p>{prose(6, 40)}")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string"))
    assert sorted((r.page_id, r.text) for r in found.collect()) == sorted(
        [(1, "A & B\nSome bold text.\nMore")] * 2 + [(2, ""), (3, ""), (4, ""), (5, prose(6, 40))]
    )


def test_main_text_of_unusual_pages(spark):
    menu = "<nav><a href=/>Home</a> <a href=/b>News</a></nav>"
    body = f"<p>{prose(6, 40)}</p>"
    pages = {
        "link": (f"<article>{body}<p>See <a href=x>this</a>, and more</p></article>", f"{prose(6, 40)}\nSee this, and more"),
        "no end of head": (f"<head><title>t</title><meta charset=utf-8><body>{menu}<article>{body}</article>", prose(6, 40)),
        "empty drawing": (f"<article><svg class='i' />{body}<svg><text>x</text></svg></article>", prose(6, 40)),
        "frame": (f"<div class='page no-sidebar'><div id='header-and-text' class='sidebar'><main>{body}</main></div></div>", prose(6, 40)),
        "heading": (f"<article><div class='entry-header'><h1>A title</h1></div>{body}</article>", f"A title\n{prose(6, 40)}"),
        "remarks": (f"<article>{body}</article><div class='comments'><article><p>{prose(8, 30)}</p></article></div>", prose(6, 40)),
        "no elements": (f"<div><a href=a>One</a></div><div><a href=b>Two</a></div><div>{prose(6, 40)}</div><div>{prose(7, 50)}</div>", f"{prose(6, 40)}\n{prose(7, 50)}"),
        "open quotes": ("<a href=\"x'>" * 20_001, ""),
    }
    rows = [(name, page, "own") for name, (page, _) in pages.items()]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "name string, html string, words string"))
    assert {r.name: r.text for r in found.collect()} == {name: text for name, (_, text) in pages.items()}
    assert main_text.extract_main_text(spark.createDataFrame([], "html string")).count() == 0


def test_list_entries_keep_the_case_of_paths(spark):
    """Brute force over entries with paths, final dots and a host with very many entries."""
    entries = ["OK.example/Private/", "ok.example/a", "dots.example.", *(f"many.example/{k}/" for k in range(3000))]
    urls = [
        "http://ok.example/Private/x", "http://ok.example/private/x", "http://ok.example/a/b", "http://ok.example/ab", "http://OK.example/a",
        "http://www.dots.example./", "http://many.example/2999/x?y", "http://many.example/3000/", "http://ok.example", "ftp:no", None,
    ]
    changes = spark.createDataFrame([("l", e, True) for e in entries], "list string, entry string, added boolean")
    captures = spark.createDataFrame([(u, "own") for u in [*urls, urls[0]]], "url string, _rules string")
    time = F.timestamp_seconds(F.lit(0))
    found = url_filter.filter_urls(captures.withColumn("fetched_at", time), changes.withColumn("changed_at", time)).collect()
    blocked = [urls[k] for k in (0, 0, 2, 4, 5, 6)]
    assert sorted(r.url for r in found if r.blocked_by) == sorted(blocked)
    assert len(found) == len(urls) + 1 and {r._rules for r in found} == {"own"}
    nothing = url_filter.filter_urls(captures.withColumn("fetched_at", time), changes.withColumn("changed_at", time).limit(0))
    assert {len(r.blocked_by) for r in nothing.collect()} == {0}


def test_urls_are_judged_by_entries_valid_when_fetched(spark):
    changes = spark.sql(
        """SELECT 'l' AS list, * FROM VALUES ('bad.example', true, timestamp'2026-01-10'), ('bad.example', false, timestamp'2026-02-10'),
        ('ok.example/x/', true, timestamp'2026-01-01'), (NULL, true, timestamp'2026-01-01') AS t(entry, added, changed_at)"""
    )
    captures = spark.sql(
        """SELECT * FROM VALUES (1, 'http://a.BAD.example/p', timestamp'2026-01-09'), (2, 'http://a.BAD.example/p', timestamp'2026-01-10'),
        (3, 'http://bad.example', timestamp'2026-02-10'), (4, 'https://ok.example/x/y?z', timestamp'2026-03-01'),
        (5, 'https://ok.example/z', timestamp'2026-03-01'), (6, NULL, timestamp'2026-03-01'), (7, 'http://notbad.example/', timestamp'2026-01-20'),
        (2, 'http://a.BAD.example/p', timestamp'2026-01-10') AS t(id, url, fetched_at)"""
    )
    found = url_filter.filter_urls(captures, changes)
    assert sorted((r.id, len(r.blocked_by)) for r in found.collect()) == [(1, 0), (2, 1), (2, 1), (3, 0), (4, 1), (5, 0), (6, 0), (7, 0)]


def test_mixer_predicts_unseen_text_better_than_chance(spark):
    words = [prose(k, 1) for k in range(40)]
    rows = [(i, " ".join(random.Random(i).choices(words, k=50))) for i in range(200)] + [(None, None), (0, "")]
    scored = mixing_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    unseen = [r for r in scored if r.held_out]
    assert len(scored) == len(rows) and unseen
    assert np.mean([r.bits_per_byte for r in unseen]) < 2.5
    assert {r.n_tokens for r in scored if r.doc_id is None} == {1}


def test_word_scores_match_brute_force(docs):
    words = {k: SPACED.findall((text or "").translate(LOWER)) + [None] for k, (_, text, *_) in enumerate(documents())}
    ids = {k: row[0] for k, row in enumerate(documents())}
    held_out = {k: i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for k, i in ids.items()}
    counts = Counter(w for k, own in words.items() if not held_out[k] for w in own)
    total = sum(counts.values())
    expected = []
    for k, own in words.items():
        score = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        expected.append((ids[k], held_out[k], len(own), sum(counts[w] > 0 for w in own), total, round(score, 5)))
    found = mixing_lm.score_texts(docs).withColumn("base_score", F.round("base_score", 5))
    assert by_id(found, "held_out", "n_tokens", "n_known", "train_tokens", "base_score") == sorted(expected, key=repr)


def test_mixer_grows_with_its_strings(spark, monkeypatch):
    monkeypatch.setattr(mixing_lm, "SLOT_BITS", (10, 14))
    strings = lambda n: spark.range(n).selectExpr("id * 7919 AS key", "1L AS n")
    assert [mixing_lm.train_mixer(strings(n)).slot_bits for n in (10, 3000, 40_000)] == [10, 12, 14]


def test_archive_round_trip_and_determinism(spark, tmp_path):
    rows = [(1, "http://a/", "same"), (2, "http://b/ c", "same"), (3, None, None), (4, "http://d/", "é" * 5000), (None, "http://e/", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, payload string")
    roots = [f"file://{tmp_path}/{name}" for name in "ab"]
    files = []
    for root in roots:
        warc.write_archive(pages, root, shard_bytes=2000, file_bytes=200)
        folder = root.removeprefix("file://")
        files.append({n: open(f"{folder}/{n}", "rb").read() for n in os.listdir(folder) if n.endswith(".gz")})
    assert files[0] == files[1] and len(files[0]) > 1
    digest = lambda text: base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.read_archive(spark, roots[0]).collect()}
    expected = {i: (len((p or "").encode()), digest(p), "response", None) for i, _, p in rows}
    assert found == expected | {2: (4, digest("same"), "revisit", 1)}


def test_quality_measures_match_brute_force(docs):
    expected = []
    for doc_id, text, *_ in documents():
        text = text or ""
        words = SPACED.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        places = {}
        for i, w in enumerate(windows):
            places.setdefault(w, []).append(i)
        covered = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)}
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        symbols = sum(c in "#*$%&|<>" for c in text)
        expected.append((doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)))
    judged = line_quality.judge_lines(docs)
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert by_id(judged, *columns) == sorted(expected, key=repr)
    clean = {r.doc_id: r.clean_text for r in judged.where("kept").collect()}
    assert clean[17] == prose(5, 80) and clean[0] == prose(1, 120)


def test_repeated_and_navigation_lines_are_removed(spark):
    first, second = prose(11, 8), prose(12, 80)
    quoted = "\u00ab Bonjour \u00bb dit-il"
    menus = ["Home > Shoes > Boots", "News / Sport / Weather", "About \u00b7 Help \u00b7 Contact"]
    text = "\n".join([first, "", *menus, second, "", first, quoted])
    row = line_quality.judge_lines(spark.createDataFrame([(text,)], "text string")).first()
    assert row.clean_text == "\n".join([first, "", second, "", quoted])
    assert row.kept and row.n_dup_lines == 1


def test_code_and_verse_keep_their_repeated_lines(spark):
    code = "def sign(x):\n    if x < 0:\n        return None\n    if not x:\n        return None\n    y = one two three four five six seven eight\n"
    code += "    y = one two three four five six seven eight\n    return x and the sign of x"
    verse = "\n".join(["Yes", prose(21, 6), "Yes", prose(22, 7), "Yes", "and so it went on ..."[:-4]])
    teaser = f"{prose(23, 30)}\nThe ten best shoes of \u2026\n{prose(24, 30)} ..."
    texts = spark.createDataFrame([(code,), (verse,), (teaser,)], "text string")
    clean = [r.clean_text for r in line_quality.judge_lines(texts).collect()]
    assert clean == [code, verse, teaser.replace("The ten best shoes of \u2026\n", "")]


def test_repeats_match_brute_force(docs):
    last, seen, expected = 10**6, {}, []
    rows = sorted(((last if i is None else i), i, (t or "").encode()) for i, t, *_ in documents())
    for order, _, raw in rows:
        for i in range(len(raw) - 99):
            seen[raw[i : i + 100]] = min(seen.get(raw[i : i + 100], (order, i)), (order, i))
    for order, doc_id, raw in rows:
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if seen[raw[i : i + 100]] < (order, i):
                gone[i : i + 100] = b"\1" * 100
        expected.append((doc_id, len(raw), bytes(b for b, g in zip(raw, gone) if not g)))
    assert by_id(repeats.remove_repeats(docs), "n_bytes", "kept_bytes") == sorted(expected, key=repr)


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)]])
def test_tables_without_text(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [
        license_scan.scan_licenses(docs),
        decontaminate.find_leaks(docs, benchmark),
        near_dedup.link_near_copies(docs),
        pieces.encode_pieces(docs, pieces.default_model()),
        mixing_lm.score_texts(docs),
        line_quality.judge_lines(docs),
        repeats.remove_repeats(docs),
    ]
    assert [df.count() for df in results] == [len(rows)] * len(results)


def test_common_phrases_alone_are_not_compared_window_by_window(spark):
    draw = random.Random(5)
    words = lambda n: " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(n))
    phrase = words(7)  # 48 bytes: too short to repeat, long enough to be noticed in every text
    rows = [(i << 20, f"{words(30)} {phrase} {words(30)}") for i in range(50)]
    scratch = fs.Scratch(spark, "phrases")
    assert repeats.find_repeats(spark.createDataFrame(rows, "base long, text string"), scratch).isEmpty()
    assert not spark.read.parquet(f"{scratch.root}/runs").isEmpty()
    assert spark.read.parquet(f"{scratch.root}/mixed").isEmpty()
