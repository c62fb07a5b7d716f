"""Operators on training text against plain versions, over rows made up for the tests."""

from __future__ import annotations

import base64
import gzip
import re
import zlib
from collections import Counter
from itertools import combinations
from random import Random
from urllib.parse import quote

import numpy as np
import pytest
from pyspark.sql import functions as F

from maillard.llm import near_duplicates
from maillard.llm.inner_product import top_inner_products
from maillard.llm.language import fit_languages, identify_languages
from maillard.llm.licenses import GAP, keywords, rules, scan_licenses, spaced
from maillard.llm.line_quality import apply_line_rules
from maillard.llm.mixing import mix_sources, mixed_documents
from maillard.llm.near_duplicates import drop_near_duplicates, link_near_duplicates
from maillard.llm.packing import first_fit_decreasing, pack_documents
from maillard.llm.quality import fit_quality, score_quality
from maillard.llm.secret_scan import find_secrets, find_spans, redact_secrets
from maillard.llm.tokens import count_tokens, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, score string, size string, kept string"
WORD = re.compile("[^\x20\x09-\x0D]+")
TOKENIZER = "word_bpe_49k.json"


def rows_of(texts, source=lambda k: f"s{k % 3}"):
    return [(k, t, "en", source(k), "own", "own", "own") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    random = np.random.RandomState(4)
    words = [f"w{k}" for k in range(400)]
    plain = [" ".join(random.choice(words, n)) for n in random.randint(1, 120, 40)]
    near = [plain[3] + " more", plain[3], "start " + plain[5]]
    odd = [None, "", " \n\t ", "a", "a b", "A b", "x " * 3000, "é ü ß z", "one two\n" * 30, "long" * 5000]
    return plain + near + odd + ["Don't stop, <|endoftext|> now; It's 42!"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    repeated = [(0, texts[0], "en", "s0", "own", "own", "own"), (None, "no id here", None, None, None, None, None)]
    return spark.createDataFrame(rows_of(texts) + repeated, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_line_rules_count_like_a_plain_loop(docs):
    for r in apply_line_rules(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").select("*").collect():
        text = r["text"] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_shared_lines_are_removed_and_depleted_documents_rejected(spark):
    menu = "home news sport weather travel food health science arts music film books games shop jobs cars homes money help about"
    own = [" ".join(f"k{k}w{j}" for j in range(40)) for k in range(30)]
    rows = rows_of([f"{menu}\n{x}" for x in own] + [menu + "\nx"] + [own[0]] * 50, lambda k: "host")
    found = {r["doc_id"]: r for r in apply_line_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[3]["cleaned"] == own[3] and found[3]["kept"]
    assert not found[30]["kept"] and not found[30]["base_failed"]
    assert all(found[k]["kept"] for k in range(31, 81)), "exact copies count as one document"


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = {}
    for k, t in enumerate(texts):
        words = WORD.findall((t or "").lower())
        sets[k] = {tuple(words[j : j + 3]) for j in range(len(words) - 2)} or ({tuple(words)} if words else set())
    group = {k: k for k in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                group[a] = group[b] = min(group[a], group[b])
    found = link_near_duplicates(docs, 3, 85).collect()
    assert len(found) == docs.count()
    for r in found:
        if r["doc_id"] is not None:
            assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[r["doc_id"]]), group[r["doc_id"]], group[r["doc_id"]] == r["doc_id"])


def test_a_large_group_of_copies_becomes_one_component(spark):
    random = np.random.RandomState(1)
    base = [f"w{k}" for k in range(200)]
    texts = []
    for k in range(120):
        words = list(base)
        for at in random.choice(200, k % 4, replace=False):
            words[at] = f"new{random.randint(1000)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    assert link_near_duplicates(docs).select("component_id").distinct().count() == 1
    assert [r["doc_id"] for r in drop_near_duplicates(docs.union(docs)).collect()] == [0]


def test_different_texts_with_one_id_both_stay(spark):
    one, other, third = (" ".join(f"{name}{k}" for k in range(40)) for name in "abc")
    rows = [(1, one), (1, other), (1, other), (2, one + " more"), (None, third), (None, other), (3, None), (3, None)]
    docs = spark.createDataFrame([(k, t, "en", "s", "own", "own", "own") for k, t in rows], SCHEMA)
    kept = [(r["doc_id"], r["text"]) for r in drop_near_duplicates(docs).collect()]
    assert Counter(kept) == Counter([(1, one), (1, other), (None, third), (3, None)])


def test_large_buckets_lose_no_link(spark, monkeypatch):
    """Each text is similar to a few before and after it only, so one central text can't link them all."""
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 1)
    texts = [" ".join([*(f"new{j}" for j in range(4 * k)), *(f"w{j}" for j in range(4 * k, 200))]) for k in range(45)]
    apart = [" ".join([*(f"w{j}" for j in range(100, 200)), *(f"own{k}x{j}" for j in range(40))]) for k in range(20)]
    found = {r["doc_id"]: r["component_id"] for r in link_near_duplicates(spark.createDataFrame(rows_of(texts + apart), SCHEMA)).collect()}
    assert found == {k: 0 if k < 45 else k for k in range(65)}


def test_similar_sets_share_a_key():
    random = np.random.RandomState(6)
    for _ in range(3000):
        pool = np.unique(random.randint(0, 1 << 40, random.randint(1, 80)))
        a, b = (pool[random.rand(len(pool)) < random.choice([0.9, 0.95, 1])] for _ in range(2))
        both = len(np.intersect1d(a, b))
        if len(a) <= len(b) and both and 100 * both >= 80 * (len(a) + len(b) - both):
            assert np.intersect1d(near_duplicates.prefix_keys(a, 0.8)[0], near_duplicates.prefix_keys(b, 0.8)[1]).size


def test_a_long_word_is_searched_for_escapes_once():
    secret = quote("password=abcdef123456ghi", safe="")  # made up for the test
    assert find_spans("% \\ " + "g" * 300_000 + f" {secret}")[0][:2] == ("assign", 300_005)


def test_tokens_and_packing_keep_every_id(docs, texts):
    from tokenizers import Tokenizer

    path = tokenizer_file(TOKENIZER)
    ids = {k: Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids for k, t in enumerate(texts)}
    for r in count_tokens(docs, path).filter("doc_id IS NOT NULL").collect():
        assert (r["n_bytes"], r["n_tokens"]) == (len((texts[r["doc_id"]] or "").encode()), len(ids[r["doc_id"]]))
    pieces = pack_documents(docs.filter("doc_id > 0"), path, group_size=20).collect()
    sequences, covered = {}, Counter()
    for r in pieces:
        own = np.array([*ids[r["doc_id"]], 1], "<u4")[r["start"] : r["start"] + r["length"]]
        assert len(own) == r["length"] and zlib.crc32(own.tobytes()) == r["ids_crc32"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        covered[r["doc_id"]] += r["length"]
    assert covered == {k: len(x) + 1 for k, x in ids.items() if k}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048


def test_first_fit_decreasing_uses_the_first_bin_with_room():
    lengths = np.array([5, 7, 3, 5, 1, 9])
    bins, offsets = first_fit_decreasing(lengths, 10)
    assert bins.tolist() == [2, 1, 1, 2, 0, 0] and offsets.tolist() == [0, 0, 7, 5, 9, 0]


def test_mix_meets_its_targets(docs, texts):
    mix = mix_sources(docs).collect()
    by_source = {}
    for r in mix:
        assert 0 <= r["taken"] <= 2 * r["size"] and r["target"] <= 2 * r["source_size"]
        by_source.setdefault(r["source"], []).append(r)
    assert sum(x[0]["target"] for x in by_source.values()) == pytest.approx(1.5 * sum(r["size"] for r in mix))
    for own in by_source.values():
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
    words = sum(len(WORD.findall(r["text"] or "")) for r in mixed_documents(docs).collect())
    assert words == sum(r["taken"] for r in mix)


def test_licences(spark):
    texts = ["Released under the MIT License.", "see the Apache-License, version 2.0; the apache license", "GNU General Public License v3 or later",
             "permit license", "nothing", None, "Licensed under CC BY-NC 4.0.", "SPDX-License-Identifier: GPL-2.0-only"]
    found = {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()}
    assert [found[k]["labels"] for k in range(8)] == [["mit"], ["apache", "apache-2.0"], ["gpl", "gpl-3.0-or-later"], [], [], [], ["cc-by-nc-4.0"], ["gpl-2.0"]]
    phrases = found[1]["phrases"]
    assert (phrases["n"], phrases["first"], phrases["last"]) == (2, 2, 8)
    assert found[5]["n_words"] == 0 and found[3]["phrases"] is None and len(rules()) > 200


def test_positions_in_a_text_of_many_notices(spark):
    """All places of overlapping rules, as a plain search finds them, in a text with thousands of notices."""
    line = "Licensed under the Apache License, Version 2.0. Copyright (c) 2020 by us.\n"
    found = scan_licenses(spark.createDataFrame(rows_of([line * 3000]), SCHEMA)).first()
    wanted = [(k * len(line) + a, k * len(line) + b, label) for k in range(3000) for a, b, label in ((0, 46, "apache-2.0"), (48, 66, "proprietary"))]
    assert [(x["start"], x["end"], x["label"]) for x in found["notices"]] == wanted


def test_licences_without_the_word_licence(spark):
    texts = {"Released under GPL v3": ["gpl-3.0"], "Available under CC BY-SA 4.0": ["cc-by-sa-4.0"], "BSD-3-Clause": ["bsd-3-clause"],
             "Permission is hereby granted, free of charge, to any person obtaining a copy": ["mit"], "An example of a simple commit, according to Mitch": []}
    found = {r["text"]: r["labels"] for r in scan_licenses(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()}
    assert found == texts


def example(parsed, draw):
    """A string made from a parsed pattern, with random choices."""
    out = ""
    for op, x in parsed:
        match str(op):
            case "LITERAL":
                out += chr(x)
            case "ANY":
                out += "."
            case "IN":
                kind, value = draw.choice(x)
                out += {"LITERAL": lambda: chr(value), "RANGE": lambda: chr(value[0]), "CATEGORY": lambda: "1"}.get(str(kind), lambda: "x")()
            case "BRANCH":
                out += example(draw.choice(x[1]), draw)
            case "SUBPATTERN":
                out += example(x[3], draw)
            case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
                out += "".join(example(x[2], draw) for _ in range(draw.randint(x[0], min(x[1], x[0] + 1))))
    return out


def test_keywords_pass_all_that_their_rules_match():
    draw = Random(1)
    for label, keyword, pattern in rules():
        parsed = re._parser.parse(pattern.replace(GAP, " "))
        texts = [t for t in (example(parsed, draw) for _ in range(60)) if re.search(pattern, t)]
        assert texts, pattern
        for text in texts:
            assert re.search(spaced(keyword), text) and any(w in text for w in keywords()[keyword]), (label, text)


def test_short_names_and_addresses_of_licences(spark):
    texts = {"Licensed under AGPL-3.0": ["agpl-3.0"], "https://creativecommons.org/publicdomain/zero/1.0/": ["cc0-1.0"],
             "Permission to use, copy, modify, and distribute this software": ["isc"]}
    found = {r["text"]: r["labels"] for r in scan_licenses(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()}
    assert found == texts


def test_licence_notices_over_several_lines(spark):
    texts = {" * the terms of the GNU Lesser General Public\n * License as published": ["gpl", "lgpl"], "Licensed under the Apache  License,\r\n# Version 2.0": ["apache", "apache-2.0"],
             "Mozilla Public License\n\n2. Definitions": ["mpl"], "released under the Acme\nWidget License": ["other"]}
    found = {r["text"]: r for r in scan_licenses(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()}
    assert {t: r["labels"] for t, r in found.items()} == texts
    assert all(t[r["notices"][0]["end"] - 1].isalnum() for t, r in found.items())


def test_secrets_below_layers_of_encoding(spark):
    secret = "password=abcdef123456ghi"  # made up for the test
    inner = base64.b64encode(gzip.compress(secret.encode())).decode()
    assert find_spans(f"see {secret} now") == [("assign", 4, 28, 0)]
    for wrapped, depth in ((quote(secret, safe="").replace("p", "%70", 1), 1), ("".join(f"\\u{ord(c):04x}" for c in secret), 1), (inner, 1), (quote(base64.b64encode(f"x {inner}".encode()).decode(), safe=""), 2)):
        spans = find_spans(f"see {wrapped} now")
        assert ("assign", 4, 4 + len(wrapped)) in {x[:3] for x in spans}, wrapped
        assert max(x[3] for x in spans) >= depth
    docs = spark.createDataFrame(rows_of([f"a {secret} b", None, "", "plain words only", f"x {inner}"]), SCHEMA)
    assert [r["text"] for r in redact_secrets(docs).sort("doc_id").collect()] == ["a [REDACTED] b", None, "", "plain words only", "x [REDACTED]"]
    assert [len(r["secrets"]) for r in find_secrets(docs).sort("doc_id").collect()] == [1, 0, 0, 0, 1]


def test_escapes_within_a_value():
    for text in ('é password: "abc%2Bdefghijkl" %C3%A9', '%C3%A9%ff {"token": "abc\\u002bdefghijkl"}'):  # made up for the test
        start, end = re.search("password|token", text).start(), text.index("jkl") + 3
        assert find_spans(text) == [("assign", start, end, 1)]


def test_secrets_in_encoded_files_of_any_kind():
    secret = "name=x\u3000y\npassword=abcdef123456ghi\n"  # made up for the test
    files = [secret.encode("utf-8-sig"), secret.encode("utf-16"), secret.encode("utf-16-be"), b"\xff\0\xfe" + secret.encode(), gzip.compress(b"a\0\xff") + gzip.compress(secret.encode() + b"\0" * 99)]
    for data in files:
        inner = base64.b64encode(data).decode()
        assert find_spans(f"see {inner} now") == [("assign", 4, 4 + len(inner), 1)], data
    assert find_spans(base64.b64encode(gzip.compress(b"")).decode()) == []


def test_secrets_in_wrapped_base64():
    noise = "".join(f"{k * k}," for k in range(300))
    secret = noise + " password=abcdef123456ghi"  # made up for the test
    for data in (secret.encode(), gzip.compress(secret.encode())):
        for width, end in ((64, "\n"), (76, "\r\n  ")):
            plain = base64.b64encode(data).decode()
            block = end.join(plain[k : k + width] for k in range(0, len(plain), width))
            assert ("assign", 4, 4 + len(block), 1) in find_spans(f"see\n{block}\nand more")


def test_inner_products_equal_brute_force(spark):
    random = np.random.RandomState(2)
    vectors = [(k, [float(x) for x in random.normal(size=8)]) for k in range(300)]
    vectors[7] = (7, vectors[200][1])
    odd = [(900, None), (1000, [1.0] * 7 + [None]), (1100, [float("nan")] * 8), (1200, [1.0, 2.0]), (5, vectors[5][1]), (None, vectors[5][1])]
    found = top_inner_products(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>"), "vec_id % 100 = 0").collect()
    whole = np.floor(1024 * np.array([v for _, v in vectors], "float32").astype("float64")).astype("int64")
    for q in (0, 100, 200):
        scores = whole @ whole[q]
        best = [int(k) for k in np.lexsort((np.arange(300), -scores)) if k != q][:10]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert own == [(n + 1, k, int(scores[k])) for n, k in enumerate(best)]
    assert {r["query_id"] for r in found} == {0, 100, 200}


def test_classifiers_on_held_out_documents(spark, tables_root):
    docs = spark.read.parquet(f"{tables_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{tables_root}/sf0.01/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    languages = identify_languages(docs.filter(held_out), fit_languages(docs.filter(~held_out)))
    assert languages.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    quality = score_quality(docs.filter(held_out), fit_quality(docs, labels.filter(~held_out))).join(labels, "doc_id")
    assert quality.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_classifiers_take_odd_texts(docs, spark):
    languages = {r["doc_id"]: r["lang_pred"] for r in identify_languages(docs, fit_languages(docs)).collect()}
    assert languages[0] == "en" and languages[43] == languages[44] == languages[45] == "und"
    labels = spark.createDataFrame([(k, k % 2) for k in range(40)] + [(None, 1), (3, None)], "doc_id long, quality int")
    assert all(0 <= r["score"] <= 1 for r in score_quality(docs, fit_quality(docs, labels)).collect())
    assert score_quality(docs, fit_quality(docs, labels.limit(0))).filter("score = 0.5").count() == docs.count()


def test_class_shares_come_from_all_labels(spark):
    docs = spark.createDataFrame(rows_of(["same words in every text"] * 1000), SCHEMA)
    model = fit_quality(docs, docs.select("doc_id", (F.col("doc_id") >= 100).cast("int").alias("quality")), per_class=50)
    assert model.good.log_scale - model.poor.log_scale == pytest.approx(np.log(9))  # equal texts, so only the shares differ


def test_empty_tables_give_empty_results(no_docs, spark):
    path = tokenizer_file(TOKENIZER)
    results = [
        apply_line_rules(no_docs), link_near_duplicates(no_docs), drop_near_duplicates(no_docs), count_tokens(no_docs, path), pack_documents(no_docs, path),
        mix_sources(no_docs), mixed_documents(no_docs), scan_licenses(no_docs), find_secrets(no_docs), redact_secrets(no_docs),
        identify_languages(no_docs, fit_languages(no_docs)), score_quality(no_docs, None),
        top_inner_products(spark.createDataFrame([], "vec_id long, embedding array<float>"), "vec_id % 100 = 0"),
    ]
    assert [x.count() for x in results] == [0] * len(results)
