"""Document operators against plain Python versions, on rows made up for these tests."""

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from platter.llm import (
    decontaminate,
    language,
    mixing,
    near_duplicates,
    outliers,
    personal_data,
    quality,
    secrets,
    token_counts,
    web_archive,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, size string"


def words(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: prose, copies, near copies, nothing, blanks, one very long word, odd characters."""
    rng = random.Random(3)
    out = [words(rng, rng.randint(12, 300)) for _ in range(60)]
    for i in range(12):
        near = out[i].split()
        near[len(near) // 2] = f"changed{i}"
        out += [out[i], " ".join(near), out[i].upper()]
    out += [None, "", " \t\n ", "one", "one two", "x" * 100_000, "é ß 12   \x1c zz", "same line\nsame line\n\n\nsame line"]
    out += [words(rng, 9000), "a b c d e a b c d e a b", "$$$ *** " * 40]
    return out


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    """Tables holding those texts, with extra columns whose names clash with results."""
    root = str(tmp_path_factory.mktemp("run"))
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "a", "b", "a"][i % 4], None if t is None else len(t), "x", "y") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{root}/documents.parquet")
    items = [(1, " ".join(texts[5].split()[3:20])), (10, "One  two!"), (2, texts[7]), (3, None), (None, texts[8]), (4, "--"), (2, texts[9])]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    labels = [(i, int("$" not in (t or ""))) for i, t in enumerate(texts)] + [(0, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    return root


@pytest.fixture(scope="module")
def empty(spark, folder, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("run"))
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{root}/{name}.parquet")
    return root


JOBS = [
    decontaminate.contamination_report,
    language.identify_languages,
    mixing.mix_report,
    near_duplicates.duplicate_components,
    outliers.judge_documents,
    personal_data.report_personal_data,
    quality.score_documents,
    secrets.scan_documents,
    token_counts.count_line_tokens,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_empty_tables_give_empty_results(spark, empty, job):
    assert job(spark, empty).count() == 0


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def all_pairs_groups(sets, percent):
    """Smallest index reachable over pairs of sets that are similar enough, comparing every pair."""
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_near_duplicates_match_all_pairs(spark, folder, texts):
    sets = [near_duplicates.shingles(t) for t in texts]
    group = all_pairs_groups(sets, 90)
    got = by_id(near_duplicates.duplicate_components(spark, folder))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_lightly_edited_copies_are_dropped(spark):
    rng = random.Random(6)
    texts = []
    for i in range(40):  # made-up texts of 100 words, each with a copy in which 1 to 4 words differ
        text = words(rng, 100).split()
        edited = [f"changed{k}" if k % 20 == 10 and k < 20 * (i % 4 + 1) else w for k, w in enumerate(text)]
        texts += [" ".join(text), " ".join(edited)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    group = all_pairs_groups([near_duplicates.shingles(t, 5) for t in texts], 80)
    assert group[3] == 2 and group[5] == 5  # two changed words still make a copy, three do not
    kept = {r["doc_id"] for r in near_duplicates.drop_near_copies(spark, docs, "").collect()}
    assert kept == {i for i, g in enumerate(group) if i == g}


def test_blocks_do_not_change_groups(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    whole, split = (sorted(near_duplicates.near_duplicate_groups(docs, block=n).collect()) for n in (1000, 2))
    assert whole == split


def test_large_groups_keep_links_that_miss_the_centre(spark):
    rng = random.Random(12)
    base, texts = words(rng, 400).split(), []
    for i in range(40):  # made-up copies that drift: each is near its neighbours, the last far from the first
        texts.append(" ".join(f"new{k}" if k < 4 * i else w for k, w in enumerate(base)))
    texts += [f"{texts[0]} tail{i}" for i in range(30)] + [words(rng, 400) for _ in range(5)]
    group = all_pairs_groups([near_duplicates.shingles(t) for t in texts], 90)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for block in (3, 20):
        got = by_id(near_duplicates.near_duplicate_groups(docs, block=block))
        assert [got[i]["component_id"] for i in range(len(texts))] == group
    assert group[39] == group[69] == 0


def test_benchmark_windows_match_direct_search(spark, folder, texts):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    fold = lambda t: pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        w = fold(r["text"])
        for i in range(max(1, len(w) - 9) if w and r["item_id"] is not None else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(r["item_id"]))
    got = by_id(decontaminate.contamination_report(spark, folder))
    for i, text in enumerate(texts):
        w, hit, items = fold(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if found := windows.get(tuple(w[k : k + n])):
                    hit.update(range(k, k + n))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert tuple(got[i])[1:] == (len(w), len(hit), len(items), digest, bool(hit))
    docs, items = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("documents", "benchmark"))
    one, many = (sorted(map(str, decontaminate.find_items(docs, items, block_chars=n).select("doc_id", "found").collect())) for n in (10**6, 1))
    assert one == many


def test_word_statistics_match_plain_counts(spark, folder, texts):
    got = by_id(outliers.judge_documents(spark, folder))
    for i, text in enumerate(texts):
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(w[k : k + 5]) for k in range(len(w) - 4)]
        seen = Counter(windows)
        repeated = {k + d for k, x in enumerate(windows) if seen[x] > 1 for d in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        expected = (len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(repeated))
        failed = len(w) < 10 or 100 * len(repeated) > 20 * len(w)
        assert tuple(got[i])[1:7] == (*expected, failed)
        assert not (failed and got[i]["kept"])


def test_outliers_are_found_despite_many_of_them(spark):
    rng = random.Random(5)
    rows = [(i, "g", rng.gauss(0, 1), rng.gauss(5, 2)) for i in range(400)] + [(i, "g", 30.0, -40.0) for i in range(400, 480)]
    df = spark.createDataFrame(rows, "id long, k string, x double, y double")
    far = {r["id"] for r in outliers.mahalanobis_distances(df, ["k"], {"x": 0.01, "y": 0.01}).where("distance > 25").collect()}
    assert far >= set(range(400, 480)) and len(far) <= 84


def test_a_cluster_of_outliers_does_not_draw_the_estimate(spark):
    rng = random.Random(11)
    rows = []
    for i in range(600):
        a, b = (rng.gauss(0, 1), rng.gauss(0, 1)) if i >= 140 else (rng.gauss(6, 0.3), rng.gauss(-6, 0.3))
        rows.append((i, "g", 3 * a + b, a + 2 * b))
    df = spark.createDataFrame([*rows, (600, "lone", 0.0, 0.0), (601, None, 99.0, 99.0)], "id long, k string, x double, y double")
    far = {r["id"] for r in outliers.mahalanobis_distances(df, ["k"], {"x": 0.05, "y": 0.05}).where("distance > 25").collect()}
    assert far == {*range(140), 601}


def test_secrets_keep_known_formats_and_learn_random_strings(spark, scratch):
    rng = random.Random(1)
    # Credentials made up for this test.
    key = lambda n, chars="0123456789abcdefABCDEFGHIJKLMNOPQRSTUVWXYZghijklmnopqrstuvwxyz": "".join(rng.choices(chars, k=n))
    plain = [f"the report_of_2024 says Token = '{key(30)}' and the_very_long identifier_name list_of {words(rng, 9)}" for _ in range(200)]
    odd = ["PASSWORD: short", "api_Key=" + key(12), "AKIA" + "A1" * 7, "AKIA1", "ab" * 8 + " deadbeef", f"see {key(40)} é", "the_very_long_identifier_name_2 of"]
    texts = plain + odd + [None, ""]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = by_id(secrets.scan_documents(spark, scratch))
    tail = [got[len(plain) + i] for i in range(len(odd) + 2)]
    assert [(r["n_assign"], r["n_access"], r["n_hex"]) for r in tail] == [(0, 0, 0), (1, 0, 0), (0, 1, 0), (0, 0, 0), (0, 0, 1)] + [(0, 0, 0)] * 4
    assert tail[5]["spans"] == "random:4:44" and tail[6]["spans"] == tail[7]["spans"] == tail[8]["spans"] == ""


def test_secrets_without_digits_and_short_ones_are_found(spark, scratch):
    rng = random.Random(8)
    # Credentials made up for this test.
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    key = lambda n, chars: "".join(rng.choices(chars, k=n))
    ordinary = "ordinary Sentences understanding RESPONSIBILITIES report_2024 2024-01-01 JavaScript KNOWLEDGE Quickly BOXING WIZARDS jumped Frozen VEGETABLES".split()
    prose = lambda: " ".join(rng.choices(ordinary, k=20))
    plain = [f"{prose()} token = {key(30, letters + '0123456789')}" for _ in range(300)]
    odd = [f"see {key(n, chars)} {prose()}" for n, chars in [(20, letters), (40, letters), (16, letters + "0123456789"), (19, letters)]]
    docs = list(enumerate(plain + odd))
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = by_id(secrets.scan_documents(spark, scratch))
    assert [got[len(plain) + i]["spans"] for i in range(len(odd))] == [f"random:4:{4 + len(t.split()[1])}" for t in odd]
    assert not any("random" in got[i]["spans"] for i in range(len(plain)))


def test_secrets_are_learned_from_every_document(spark, monkeypatch):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("any text").alias("text"))
    monkeypatch.setattr(secrets, "learn_ratios", lambda docs: (docs.count(), "of the others"))
    monkeypatch.setattr(secrets, "learn_margin", lambda docs, ratios: (docs.count(), ratios))
    monkeypatch.setattr(secrets, "span_finder", lambda ratio, margin: (ratio, margin))
    assert secrets.trained_finder(docs) == (30_000, (30_000, "of the others"))


def test_masking_learns_from_every_document(spark, monkeypatch):
    docs, counts = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("any text").alias("text")), []
    monkeypatch.setattr(secrets, "learn_ratios", lambda docs: (counts.append(docs.count()), None))
    monkeypatch.setattr(secrets, "learn_margin", lambda docs, ratios: counts.append(docs.count()))
    monkeypatch.setattr(secrets, "span_finder", lambda ratio, margin: lambda text: [])
    assert secrets.mask_secrets(spark, docs, "").where("text = 'any text'").count() == 30_000
    assert counts == [30_000, 30_000]


def test_models_count_all_strings_and_those_of_a_part_only_the_others(spark):
    # Credentials made up for this test.
    texts = [f"identifier{i} token = {'xq7Zk9Lw' * 2}{i:04}" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ratio, of_others = secrets.learn_ratios(docs)
    part = {r["text"]: r["part"] for r in secrets._texts_by_part(docs).collect()}
    for got, used in [(ratio, texts), *((r, [t for t in texts if part[t] != p]) for p, r in enumerate(of_others))]:
        counts = np.zeros((2, 128 * 128))
        for text in used:
            values = [value for *_, value in secrets.known_spans(text)]
            for label, strings in enumerate([secrets._ordinary(text, values), values]):
                for pair in secrets._transitions(strings):
                    counts[label, pair] += 1
        assert np.allclose(got, secrets._ratio(counts))
    assert len(set(part.values())) == 3


def test_personal_data_formats_and_contexts(spark, scratch):
    # Addresses and numbers made up for this test.
    seeds = [f"please phone me +1 555 010 {i:04} now" for i in range(30)]
    odd = ["please phone me 555-010-7777 now", "a@b.c_d@e.f", "1.2.3.4.5 300.1.1.1 001.2.3.4", "4111 1111 1111 1111", "4111 1111 1111 1112", None, "", "7" * 30_000]
    spark.createDataFrame(list(enumerate(seeds + odd)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = by_id(personal_data.report_personal_data(spark, scratch))
    spans = [got[len(seeds) + i]["spans"] for i in range(len(odd))]
    assert spans == ["context:16:28", "email:0:5,email:5:11", "ip:0:7,ip:20:29", "card:0:19", "", "", "", ""]


def test_addresses_in_texts_without_digits_teach_contexts(spark):
    # Addresses and numbers made up for this test.
    name = lambda i: "abcdefghij"[i // 10] + "abcdefghij"[i % 10]
    texts = [f"write to me at {name(i)}@example.org" for i in range(30)] + ["write to me at 555-010-7777 now", "nothing here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(personal_data.find_personal_data(docs))
    spans = [[(e["start"], personal_data.KINDS[e["kind"]], e["end"]) for e in got[i]["entities"]] for i in (0, 30, 31)]
    assert spans == [[(15, "email", 29)], [(15, "context", 27)], []]


def test_mix_takes_what_each_source_should_give(spark, scratch):
    rng = random.Random(2)
    rows = [(i, rng.choice([None, "a", "b", "b", "b", "c"]), rng.randint(0, 50)) for i in range(3000)] + [(7, "c", 10)] * 2
    mixed = mixing.systematic_copies(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    assert len(mixed) == len(rows) and {r["copies"] for r in mixed} <= {0, 1, 2}
    total, target = Counter(), {}
    for r in mixed:
        total[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
        assert r["target"] <= 2 * r["source_size"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(s for *_, s in rows))
    assert all(abs(total[s] - target[s]) <= 50 for s in target)


def test_classifier_and_language_on_unseen_texts(spark, scratch):
    rng = random.Random(4)
    rows = []
    for i in range(500):
        lang, letters = rng.choice([("en", "abcdefg"), ("xx", "rstuvwé")])
        bad = rng.random() < 0.3
        text = " ".join(w + "***" * bad for w in words(rng, 40, letters).split())
        rows.append((i, text, lang, 1 - bad))
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    df.write.parquet(f"{scratch}/documents.parquet")
    df.select("doc_id", "quality").write.parquet(f"{scratch}/labels.parquet")
    scored, guessed = by_id(quality.score_documents(spark, scratch)), by_id(language.identify_languages(spark, scratch))
    unseen = [r for r in rows if scored[r[0]]["held_out"]]
    assert sum(scored[r[0]]["predicted"] == r[3] for r in unseen) >= 0.95 * len(unseen)
    assert sum(guessed[r[0]]["lang_pred"] == r[2] for r in unseen) >= 0.95 * len(unseen)


def test_rare_languages_are_learned_from_a_bounded_sample(spark, scratch):
    rng = random.Random(7)
    letters = {"en": "abcdefg", "xx": "rstuvwé", "yy": "hijklmn"}
    langs = ["yy" if i % 500 == 0 else "xx" if i % 10 == 1 else "en" for i in range(6000)]
    rows = [(i, words(rng, 20, letters[lang]), lang) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    taken = Counter(r["lang"] for r in language.sample_languages(docs, "doc_id", "lang", 100).collect())
    assert taken == {"en": 44, "xx": 44, "yy": 12}
    guessed = by_id(language.identify_languages(spark, scratch, train_rows=30))
    assert all(guessed[i]["lang_pred"] == "yy" for i, lang in enumerate(langs) if lang == "yy")


def test_odd_texts_get_defined_answers(spark, folder, texts):
    lang, score = by_id(language.identify_languages(spark, folder)), by_id(quality.score_documents(spark, folder))
    for i, text in enumerate(texts):
        assert 0 <= score[i]["score"] <= 1 and 0 <= lang[i]["score"] <= 1
        assert (lang[i]["lang_pred"] == "und") == (not any(map(str.isalpha, text or "")))


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_line_tokens_add_up(spark, folder, texts, rule):
    for r in token_counts.count_line_tokens(spark, folder, rule=rule).collect():
        assert sum(r["line_tokens"]) == pytest.approx(r["n_tokens"])
        assert (r["n_tokens"] == 0) == (not texts[r["doc_id"]])


def test_tokens_across_an_edge_follow_the_rule():
    import numpy as np

    edges, at = np.array([0, 4, 6]), np.array([0, 1, 6])  # a token of four bytes lies across position 1
    assert [np.diff(token_counts.tokens_before(edges, at, r)).tolist() for r in token_counts.RULES] == [[1, 1], [0, 2], [0.25, 1.75]]


def test_derived_records_read_back(spark, scratch):
    page = "<title>T &amp; x</title><script>no()</script><p>One<b>two</b><p>é &lt;3 <a href='/a?b=1&amp;c'>go</a><!-- gone"
    pages = spark.createDataFrame([(1, "http://example.com/", page), (2, None, None)], "page_id long, url string, html string")
    made = web_archive.derived_records(web_archive.responses(pages, "page_id", "url", "html", "2024-01-01T00:00:00Z")).coalesce(1)
    web_archive.write_records(made, f"{scratch}/out")
    data = b"".join(r["content"] for r in spark.read.format("binaryFile").load(f"{scratch}/out").collect())
    records = []
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        assert rest[size : size + 4] == b"\r\n\r\n"
        records.append((fields["WARC-Type"], fields["WARC-Refers-To"], fields["WARC-Source-Payload-Digest"], rest[:size].decode()))
        data = rest[size + 4 :]
    assert sorted(records) == sorted((r["warc_type"], r["refers_to"], r["source_digest"], r["block"]) for r in made.collect())
    text = next(r[3] for r in records if r[0] == "conversion" and r[3])
    assert text == "Onetwo\né <3 go"
    assert any("title: T & x" in r[3] and "outlink: /a?b=1&c" in r[3] for r in records)


def test_links_are_found_with_and_without_quotes():
    page = """<a href=/page>1</a> <a class=x href = /b?c=1&amp;d=2 id=y>2</a> <a href="/q r">3</a> <a href=''>4</a> <a name=z>5</a><a title="a href=no" href=/yes>6</a>"""
    assert web_archive.page_content(page)["links"] == ["/page", "/b?c=1&d=2", "/q r", "", "/yes"]


@pytest.mark.parametrize("start", ["<a ", "<a href", "<p ", "<title ", "<a x='", '<a href="', "<a b=c "])
def test_malformed_pages_take_one_pass(start):
    began = time.process_time()
    web_archive.page_content(start * (1_000_000 // len(start)))
    assert time.process_time() - began < 5


def test_only_the_attribute_itself_is_a_link():
    page = """<a data-href="x" href="y">1</a><a title='see href="no"' href="/yes">2</a><a title="a>b" HREF=z>3</a><abbr href=no>4</abbr>"""
    assert web_archive.page_content(page) == {"text": "1234", "title": None, "links": ["y", "/yes", "z"]}
