"""Secrets, pseudonyms, quality rules and the quality classifier."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from attemptflow.llm import pseudonyms, quality_classifier, quality_rules, secret_ledger
from attemptflow.session import new_run_dir

DOCS = "doc_id long, text string, lang string"


def test_ledger_scans_each_content_once_and_reports_every_path(spark):
    # Invented credentials.
    key = "AKIA" + "ABCDEFGH12345678"
    rows = [("a", f"x {key} y"), ("b", f"x {key} y"), ("b", 'é😀 API_KEY = "abcdef" secret=token: abcdefg'),
            ("c", None), ("c", ""), (None, "0123456789abcdef01234567")]
    versions = spark.createDataFrame([(p, t, 1) for p, t in rows], "path string, text string, blob int")
    ledger = f"{new_run_dir(spark, 'test')}/ledger"

    def found(rules="first"):
        return sorted(((r.path or "", [tuple(s) for s in r.spans])
                       for r in secret_ledger.scan_history(versions, ledger, rules).collect()))

    expected = [("", [("hex", 0, 24)]), ("a", [("access", 2, 22)]), ("b", [("access", 2, 22)]),
                ("b", [("assign", 3, 20)]), ("c", []), ("c", [])]
    assert found() == expected
    assert secret_ledger.read_ledger(spark, ledger).count() == 4
    assert found() == expected
    assert secret_ledger.read_ledger(spark, ledger).count() == 4
    assert found("next") == expected
    assert secret_ledger.read_ledger(spark, ledger).count() == 8


def test_every_edit_of_the_rules_is_a_new_version():
    rules = secret_ledger.RULES
    kind, pattern, least = rules[0]
    edits = [rules, rules[1:], ((kind, pattern, least + 1), *rules[1:]),
             ((kind, re.compile(pattern.pattern, re.ASCII), least), *rules[1:])]
    assert len({secret_ledger.rules_version(r) for r in edits}) == len(edits)
    assert secret_ledger.rules_version(tuple(rules)) == secret_ledger.RULES_VERSION


def test_pseudonyms_keep_formats_links_and_all_other_text(spark):
    # Invented personal data.
    text = ("Ana bo.42@mail.example.com, +1 (555) 123-4567; 4041894974608795 or 4041 8949 7460 8795 "
            "42.144.35.254 1984-02-29 123-45-6789 but 4041894974608796, 999.1.1.1, 1984-02-30, v1.2.3 stay")
    rows = [(1, text, "en"), (2, f"again {text}", "en"), (3, None, None), (4, "", None)]
    out = {r.doc_id: r.text for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, DOCS), "key").collect()}
    assert out[2] == f"again {out[1]}" and out[3] is None and out[4] == ""
    m = re.fullmatch(r"Ana ([a-z]{2}\.\d\d)@mail\.example\.com, \+1 (\(\d{3}\) \d{3}-\d{4}); (\d{16}) or ([\d ]{19}) "
                     r"(\d+\.\d+\.\d+\.\d+) (\d{4}-\d\d-\d\d) (\d{3}-\d\d-\d{4}) but 4041894974608796, 999\.1\.1\.1, "
                     r"1984-02-30, v1\.2\.3 stay", out[1])
    assert m and m[3] == m[4].replace(" ", "") and not set(m.groups()) & set(re.split("[ ,;@]+", text))
    digits = [int(d) for d in reversed(m[3])]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    other = pseudonyms.pseudonymise(spark.createDataFrame(rows[:1], DOCS), "other").first().text
    assert other != out[1]


def test_feistel_is_a_permutation(spark):
    numbers = spark.range(270 * 7).selectExpr("array(id div 7, id % 7) AS v", "array(270L, 7L) AS r")
    out = numbers.select(pseudonyms.feistel(numbers.v, numbers.r, "k").alias("v")).collect()
    assert {tuple(r.v) for r in out} == {(a, b) for a in range(270) for b in range(7)}


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    again = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(again))


def test_quality_counts_equal_plain_python(spark):
    prose = "the cat of the house and the dog in the garden is old for a cat that sleeps " * 2
    texts = [None, "", " ", "a b c", "a b c a b c", "a a a a", "x\n\nx\n x\nx", "|#*$%&<>", "é\u3000ß 😀 b", prose,
             "w " * 30_000, "\n".join(map(str, range(300))), prose.upper() * 3,
             " ".join(f"{w}of the" for w in map(str, range(90)))]
    rows = [(i, t, "en" if i % 2 else None, 0) for i, t in enumerate(texts)]
    got = quality_rules.judge_quality(spark.createDataFrame(rows, DOCS + ", n_words int")).collect()
    assert len(got) == len(texts)
    for r in got:
        want = counted(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, texts[r.doc_id]
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)
    assert quality_rules.judge_quality(spark.createDataFrame([], DOCS)).collect() == []


def test_repeated_words_of_a_long_text(spark):
    """An invented text whose many windows all occur twice, far apart."""
    half = [f"{i}" for i in range(60_000)]
    rng = random.Random(4)
    mixed = [rng.choice("abcdefgh") for _ in range(300)]
    for words in (half + half, mixed):
        row = spark.createDataFrame([(words,)], "words array<string>").select(
            quality_rules.repeated_words(F.col("words")).alias("n")).first()
        assert row.n == counted(" ".join(words))[4]


def test_rare_languages_are_judged_by_their_own_text(spark):
    # Invented text.
    def text(words, seed):
        return " ".join(random.Random(seed).choices(words.split(), k=120))

    english = "the cat and dog of house in garden is old for that sleeps to bright morning river walks under stone"
    russian = "кот и собака в старом доме спят под тёплым солнцем пока река течёт мимо сада где растут яблони"
    greek = "η γάτα και ο σκύλος στο παλιό σπίτι κοιμούνται κάτω από τον ήλιο ενώ το ποτάμι κυλά δίπλα"
    rows = [(i, text(english, i), "en") for i in range(1500)]
    rows += [(2000 + i, text(russian, i), "ru") for i in range(12)] + [(3000, text(greek, 0), "el")]
    rows += [(4000, text(english.upper(), 0), "en"), (4001, text(english.upper(), 1), "ru")]
    out = quality_rules.judge_quality(spark.createDataFrame(rows, DOCS))
    assert {r.doc_id for r in out.where("NOT kept").collect()} == {4000, 4001}
    assert out.count() == len(rows)


def test_classifier_separates_held_out_documents(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.1" / "documents.parquet"))
    labels = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet"))
    unseen = quality_classifier.held_out(labels.doc_id)
    model = quality_classifier.fit(docs, labels.where(~unseen))
    rows = quality_classifier.score_quality(docs, model).join(labels.where(unseen), "doc_id").toPandas()
    assert (rows.predicted == rows.quality).mean() > 0.95
    assert abs(rows.score.mean() - rows.quality.mean()) < 0.05


def test_every_example_is_in_the_dictionary():
    texts = [f"{i:04}".encode() * 300 for i in range(750)]
    dictionary = quality_classifier._dictionary(texts)
    assert len(dictionary) <= quality_classifier.DICTIONARY_BYTES
    assert all(t[:8] in dictionary for t in texts)


def test_classifier_without_labels_or_text(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", None), (3, "some text", None)], DOCS)
    none = spark.createDataFrame([], "doc_id long, quality int")
    scored = quality_classifier.score_quality(docs, quality_classifier.fit(docs, none)).collect()
    assert [(r.doc_id, r.score, r.predicted) for r in scored] == [(1, 0.5, 0), (2, 0.5, 0), (3, 0.5, 0)]
    one = spark.createDataFrame([(3, 1), (3, 1), (1, None)], "doc_id long, quality int")
    assert len(quality_classifier.score_quality(docs, quality_classifier.fit(docs, one)).collect()) == 3
