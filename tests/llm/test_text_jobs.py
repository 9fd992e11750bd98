"""Text operators against plain Python versions, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from labortide.llm import benchmark_leaks, language, licenses, near_duplicates, pieces, quality
from labortide.llm import repeated_lines, repeated_passages, secret_scan, token_counts

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_2 string"


def table(spark, texts, lang="en"):
    rows = [(i, t, lang, "host", len(t or ""), "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def made_up_texts(seed=3, count=60):
    """Random words, with copies, edited copies, shared passages and odd texts."""
    rng = random.Random(seed)
    words = ["w" + "".join(rng.choices("abcdeé", k=3)) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 150))) for _ in range(count)]
    passage = " ".join(rng.choices(words, k=30))
    for i in range(0, count, 5):
        texts[i] = texts[i] + "\n" + passage + "\n" + texts[i + 1]
    edited = texts[1].split() or ["x"]
    edited[len(edited) // 2] = "changed"
    return [*texts, texts[0], texts[0], " ".join(edited), None, "", " \n\t ", "one", "same " * 90, texts[5] * 40]


def result(df, *columns):
    return {row[0]: tuple(row)[1:] for row in df.select("doc_id", *columns).collect()}


def test_passages_equal_a_scan_in_document_order(spark):
    texts = made_up_texts()
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words = re.findall(WORD, text or "")
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    found = repeated_passages.remove_repeated_passages(table(spark, texts))
    assert result(found, "n_words", "n_removed", "kept_text") == expected


def test_groups_equal_links_over_all_pairs(spark):
    texts = made_up_texts(5)
    sets = []
    for text in texts:
        words = re.findall(WORD, (text or "").lower())
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and 100 * len(one & other) >= 80 * len(one | other):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates.near_duplicates(table(spark, texts), size=4)
    assert result(found, "n_shingles", "component_id") == {i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("count", [1, 9, 90, 569, 600, 5000])
def test_sketches_allow_every_pair_that_is_similar_enough(spark, count):
    import numpy as np

    rng = np.random.default_rng(count)
    rows = []
    for shared in [-(-count * 8 // 9)] * 50 + [count // 2] * 50:  # similarities of 0.8 or more, and of a third
        members = rng.integers(0, 2**63, 2 * count - shared).astype(np.uint64)
        one, other = np.sort(members[:count]), np.sort(members[count - shared :])
        rows.append((100 * shared >= 80 * len(members), *(near_duplicates.odd_sketch(x).tolist() for x in (one, other))))
    pairs = spark.createDataFrame(rows, "linked boolean, one array<long>, other array<long>")
    size = F.lit(count)
    allowed = near_duplicates.differing_bits(F.col("one"), F.col("other")) <= near_duplicates.most_bits(size, size, 80)
    found = pairs.select("linked", allowed.alias("allowed")).collect()
    assert all(r.allowed for r in found if r.linked)
    assert not any(r.allowed for r in found if not r.linked)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edit_chars", [25, 12])
def test_lines_equal_all_pairs_edit_distance(spark, edit_chars):
    rng = random.Random(edit_chars)
    lines = ["".join(rng.choices("abé ", k=rng.randint(15, 32))) for _ in range(30)]
    for line in lines[:20]:
        changed = list(line)
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(changed))
            changed[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "b"])
        lines.append("".join(changed))
    texts = ["\n".join(rng.choices(lines, k=3)) for _ in range(30)] + [None, "", "\n\n", lines[0], lines[0]]
    first = {}
    for i, text in enumerate(texts):
        for at, line in enumerate((text or "").split("\n")):
            if len(line) >= repeated_lines.LEAST_CHARS or any(map(str.isalnum, line)):
                first.setdefault(line, (i, at))
    long = [x for x in first if len(x) >= repeated_lines.LEAST_CHARS]
    near = {a for a in long for b in long if first[b] < first[a] and distance(a, b) <= max(1, min(len(a), len(b)) // edit_chars)}
    expected = {}
    for i, text in enumerate(texts):
        own = [] if text is None else text.split("\n")
        stays = [x for at, x in enumerate(own) if x not in first or (first[x] == (i, at) and x not in near)]
        expected[i] = (len(own), len(own) - len(stays), None if text is None else "\n".join(stays))
    assert near
    found = repeated_lines.remove_repeated_lines(table(spark, texts), edit_chars)
    assert result(found, "n_lines", "n_removed", "kept_text") == expected


def test_long_lines_may_differ_by_more_edits(spark):
    rng = random.Random(4)
    texts = []
    for size in [60, 210, 210, 700, 3000] * 8:
        line = "".join(rng.choices("abcdefghé ", k=size))
        edited = list(line)
        for at in range(12, size - size // 20, 25):  # as far apart as possible
            edited[at] = rng.choice(["", "X", "X" + edited[at]])
        texts += [line, "".join(edited), "".join(edited[:30]) + "Y" * (size // 25 + 1) + line[30:]]
    found = result(repeated_lines.remove_repeated_lines(table(spark, texts)), "n_removed")
    assert found == {i: (int(i % 3 == 1),) for i in range(len(texts))}


def test_near_equal_lines_without_spaces_are_found(spark):
    rng = random.Random(8)
    texts = []
    for size in [50, 100, 400, 2000] * 5:
        line = "".join(rng.choices("bcdfghklm", k=size))  # made-up text without words
        edited = list(line)
        for at in range(5, size - size // 20, 25):
            edited[at] = "X"
        texts += [line, "".join(edited[:size])]
    found = result(repeated_lines.remove_repeated_lines(table(spark, texts)), "n_removed")
    assert found == {i: (i % 2,) for i in range(len(texts))}


def test_lines_of_repeated_rows_stay(spark):
    line = "".join(random.Random(3).choices("abcdefgh ", k=200))
    rows = [(0, line), (0, line), (1, line[:150] + "X" * 50), (1, line[:150] + "X" * 50)]
    found = repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.n_removed) for r in found.collect()} == {(0, 0), (1, 0)}


def test_short_lines_go_if_they_repeat_and_hold_a_word(spark):
    texts = ["Read more.\n}\n\nfirst", "Read more.\n}\n\nsecond", "Read more!"]
    found = result(repeated_lines.remove_repeated_lines(table(spark, texts)), "n_removed", "kept_text")
    assert found == {0: (0, texts[0]), 1: (1, "}\n\nsecond"), 2: (0, texts[2])}


def test_leaks_equal_a_search_for_every_window(spark):
    texts = made_up_texts(7)
    items = [("a", " ".join(texts[2].split()[:25]).upper()), ("b", "same same same"), ("c", None), ("d", ""), ("a", texts[0][-80:])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")  # é stays as it is
    windows = []
    for item, text in items:
        words = re.findall(word, lower(text))
        windows += [(item, words[i : i + 10]) for i in range(max(1, len(words) - 9) if words else 0)]
    expected = {}
    for i, text in enumerate(texts):
        words, hits, owners = re.findall(word, lower(text)), set(), set()
        for item, window in windows:
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hits.update(range(at, at + len(window)))
                    owners.add(item)
        expected[i] = (len(words), sorted(hits), sorted(owners))
    assert result(benchmark_leaks.find_leaks(table(spark, texts), benchmark), "n_words", "hits", "items") == expected


def test_leaks_are_the_same_with_many_benchmark_blocks(spark, monkeypatch):
    texts = made_up_texts(8)
    benchmark = spark.createDataFrame([(str(i), texts[i]) for i in range(0, 12, 2)], "item_id string, text string")
    whole = result(benchmark_leaks.find_leaks(table(spark, texts), benchmark), "hits", "items")
    monkeypatch.setattr(benchmark_leaks, "BLOCK_BYTES", 1500)
    assert result(benchmark_leaks.find_leaks(table(spark, texts), benchmark), "hits", "items") == whole


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_encoding_whole_texts(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    texts = [*made_up_texts(), "a  b\n c 　d  e", " x ", "end<|endoftext|> of text", "x" * 3000, "it's 12 o'clock .. ?"]
    expected = {i: (len((t or "").encode()), len(tokenizer.encode(t or "").ids)) for i, t in enumerate(texts)}
    found = token_counts.token_counts(table(spark, texts), vocabulary("byte_bpe_50k.json"))
    assert result(found, "n_bytes", "n_tokens") == expected


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    from sentencepiece import SentencePieceProcessor

    file = vocabulary("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=file)
    texts = [*made_up_texts(), "  two  spaces ", "tab\t\r\nline", "e.g. (x) -> y;", "日本語 \U0001f600 ﬁ", "a" * 300, "\x00"]
    docs = table(spark, texts)
    encoded = pieces.encode_pieces(docs, file)
    assert result(encoded, "piece_ids") == {i: (None if t is None else model.encode(t),) for i, t in enumerate(texts)}
    assert result(pieces.decode_pieces(encoded, file), "text") == {i: (t,) for i, t in enumerate(texts)}


def test_ledger_scans_each_text_once_per_rule_version(spark, scratch_dir):
    # Made-up credentials.
    texts = ["password = hunter22 x", None, "AKIA" + "Z" * 16 + " " + "0f" * 12, "password = hunter22 x", "token:abc"]
    docs = table(spark, texts)
    ledger = secret_scan.update_ledger(spark, docs, f"{scratch_dir}/ledger")
    distinct = 4  # two documents share a text
    assert ledger.count() == distinct * len(secret_scan.RULES)
    assert secret_scan.scan_unseen(docs, ledger).isEmpty()
    changed = (secret_scan.Rule("hex", 2, "[0-9a-f]+", least=30), *secret_scan.RULES[:2])
    again = secret_scan.scan_unseen(docs, ledger, changed)
    assert {(r.rule, r.version) for r in again.collect()} == {("hex", 2)} and again.count() == distinct
    found = result(secret_scan.document_findings(docs, ledger), "found")
    assert result(secret_scan.document_findings(docs, ledger.union(ledger)), "found") == found
    more = table(spark, [*texts, "token = abcdef"])
    secret_scan.update_ledger(spark, more, f"{scratch_dir}/ledger")
    assert secret_scan.read_ledger(spark, f"{scratch_dir}/ledger").count() == (distinct + 1) * len(secret_scan.RULES)
    assert [(x.kind, x.start, x.end) for x in found[0][0]] == [("assign", 0, 19)] and found[3] == found[0]
    assert [x.kind for x in found[2][0]] == ["access", "hex"] and found[1] == found[4] == ([],)


def test_secrets_equal_a_plain_search(spark):
    rng = random.Random(5)
    # Made-up credentials, cut and joined at random.
    parts = ["password", "API_key", "secret", "'", '"', " ", " = ", ":", "AKIA", "Z7" * 8, "0af3" * 6, "hunter22", "é", "\n", "=="]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(200)]
    assign = r"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+))"""
    docs = table(spark, texts)
    found = result(secret_scan.document_findings(docs, secret_scan.scan_unseen(docs)), "found")
    kinds = ["assign", "access", "hex"]
    for i, text in enumerate(texts):
        expected = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.ASCII) if len(m[1]) >= 6]
        expected += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        expected += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        spans = [(x.start, kinds.index(x.kind), x.end) for x in found[i][0] if x.kind in kinds]
        assert spans == sorted(expected)


def test_quality_figures_equal_plain_counts(spark):
    texts = [*made_up_texts(), "a b c a b c", "x y\nx y\n \n \nx y", "#1 * $%", "r s t r s t r s t u"]
    expected = {}
    for i, text in enumerate(texts):
        words = re.findall(WORD, text or "")
        runs = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        twice = {j + k for j, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
        expected[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(twice))
    found = quality.quality_verdicts(table(spark, texts))
    assert result(found, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words") == expected


def test_hosts_with_failing_documents_are_rejected(spark):
    good, bad = " ".join(map(str, range(60))), "short"
    rows = [(i, good if i % 50 else bad, "good") for i in range(200)]
    rows += [(1000 + i, bad if i % 50 else good, "bad") for i in range(200)] + [(2000, good, "new"), (2001, good, None)]
    found = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    kept = {r.doc_id for r in found.where("kept").collect()}
    assert kept == {i for i, text, host in rows if text == good and host != "bad"}


def test_documents_of_worse_hosts_are_judged_more_strictly(spark):
    good = " ".join(f"word{i}" for i in range(60))
    some, many, letters = good + " |" * 40, good + "#" * 70, " ".join("abcdefghij" * 6)
    lines = good + "\nsame" * 3  # half of the lines repeat, which only the strict limit forbids
    rows = [("usual", text) for text in [good] * 400 + [some, many, letters, lines]]
    rows += [("worse", text) for text in [good] * 60 + [many] * 40 + [some, lines]]
    table = spark.createDataFrame([(i, text, host) for i, (host, text) in enumerate(rows)], "doc_id long, text string, source string")
    kept = {r.doc_id for r in quality.quality_verdicts(table).where("kept").collect()}
    stays = {"usual": {good, some, lines}, "worse": {good}}
    assert kept == {i for i, (host, text) in enumerate(rows) if text in stays[host]}


def test_license_detections_inside_others_are_suppressed(spark):
    texts = [
        "Licensed under the Apache License, Version 2.0 and the MIT license.",
        "GNU Lesser General Public License, version 2.1 or any later",
        "SPDX-License-Identifier: BSD-3-Clause",
        None,
        "",
        "no notice here",
        "mit license mit license",
    ]
    found = result(licenses.license_scan(table(spark, texts)), "n_words", "starts", "base_labels", "labels")
    assert found[0] == (12, [3, 10], ["apache", "mit"], ["apache", "apache-2.0", "mit"])
    assert found[1][2:] == (["gpl"], ["gpl", "lgpl-2.1-or-later"])
    assert found[2][3] == ["bsd-3-clause"]
    assert found[3] == found[4] == (0, [], [], []) and found[5] == (3, [], [], [])
    assert found[6] == (4, [0, 2], ["mit"], ["mit"])


def test_spdx_identifiers_give_their_label(spark):
    expected = {
        "EUPL-1.2": ["eupl"],
        "CDDL-1.0": ["cddl"],
        "BSL-1.0": ["boost-1.0"],
        "BUSL-1.1": ["bsl-1.1"],
        "0BSD": ["bsd-zero-clause"],
        "GPL-3.0-or-later": ["gpl-3-or-later"],
        "GPL-2.0+": ["gpl-2-or-later"],
        "GPL-2.0-only WITH Classpath-exception-2.0": ["gpl-2"],
        "LGPL-2.1-only": ["lgpl-2.1"],
        "AGPL-3.0-or-later": ["agpl-3-or-later"],
        "GFDL-1.3-no-invariants-or-later": ["gfdl-1.3-or-later"],
        "CC-BY-SA-3.0-DE": ["cc-by-sa-3.0"],
        "Apache-2.0": ["apache-2.0"],
        "(MIT OR Apache-2.0) AND ISC": ["apache-2.0", "isc", "mit"],
        "MIT. Vim is an editor": ["mit"],
        "Unheard-Of-1.0": [],
    }
    found = licenses.license_scan(table(spark, [f"// SPDX-License-Identifier: {x}\ncode" for x in expected]))
    assert [x for (x,) in result(found, "labels").values()] == list(expected.values())


def test_languages_are_told_apart_on_unseen_texts(spark):
    rng = random.Random(2)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ei", "tz"], "cc": ["eau", "ou", "que", "é"]}
    make = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30))
    rows = [(i, make(lang), lang) for i, lang in enumerate(list(parts) * 40)]
    model = language.train(spark.createDataFrame([*rows, (999, None, "aa"), (998, "x", None)], "doc_id long, text string, lang string"))
    fresh = [(i, make(lang)) for i, lang in enumerate(list(parts) * 20)] + [(900, None), (901, "12 !?"), (902, "")]
    docs = spark.createDataFrame(fresh, "doc_id long, text string")
    found = result(language.identify(docs, model), "lang_pred", "score")
    right = sum(found[i][0] == lang for i, lang in enumerate(list(parts) * 20))
    assert right >= 57 and all(found[i] == ("und", 0.0) for i in (900, 901, 902))
    assert all(0 <= score <= 1 for _, score in found.values())
    assert language.identify(docs, None).where(F.col("lang_pred") != "und").isEmpty()


def test_very_long_texts_keep_their_language(spark):
    rng = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyz "
    odds = {"aa": [1 / (i + 1) for i in range(27)], "bb": [1 / (27 - i) for i in range(27)]}
    make = lambda lang, size: "".join(rng.choices(letters, odds[lang], k=size))
    rows = [(i, make(lang, 2000), lang) for i, lang in enumerate(list(odds) * 40)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    long = [(i, make(lang, 2_000_000)) for i, lang in enumerate(odds)] + [(2, make("bb", 2000) + "1" * 50_000)]
    found = result(language.identify(spark.createDataFrame(long, "doc_id long, text string"), model), "lang_pred", "score")
    assert [found[i][0] for i in range(3)] == ["aa", "bb", "bb"]
    assert all(score > 0.8 for _, score in found.values())


def test_lines_come_with_other_values_of_their_own_rows(spark):
    rows = [(1, "a b\nc", "x"), (1, "a b\nc", "y"), (1, "d", "z"), (None, "c", "v"), (None, None, "w"), (2, "c\ne", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = repeated_lines.remove_repeated_lines(docs, others=F.struct("source"))
    got = sorted((r.others.source or "", r.doc_id, r.kept_text) for r in found.collect())
    assert [x[0] for x in got] == ["", "v", "w", "x", "y", "z"]
    assert got[0] == ("", 2, "e") and got[1][2] == "c" and got[2][2] is None and got[3][1:] == got[4][1:]
