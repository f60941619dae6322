"""Each corpus operation on rows built here, against a plain computation of the same result."""

import hashlib
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from taxlens.llm import chat, decontaminate, jaccard_join, language, line_dedup, packing, secrets, suffix_dedup, topk_search, toxicity

DOCS = "doc_id long, text string, text_hash string, score string, n_lines string"


def made_up_texts(n=60, seed=3):
    """Random words, near copies, shared passages and odd texts, all made up for the tests."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéöß") for _ in range(rng.randint(1, 8))) for _ in range(300)]
    passage = " ".join(rng.choices(words, k=20))
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(n)]
    for i in range(0, n, 4):
        own = texts[i].split()
        own[len(own) // 2] = "Changed"
        texts.append(" ".join(own))
        texts.append(f"{texts[i + 1]}\n{passage}\n  {passage.upper()}\t\nend {i}")
    return [*texts, None, "", " \n\t", "one", "ONE", "x" * 300, "x" * 300, "a b c d e f", texts[0], "long " * 20_000]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns with names that the operations use themselves.
    return spark.createDataFrame([(i, t, "h", "s", "n") for i, t in enumerate(texts)], DOCS).repartition(5).cache()


@pytest.fixture
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_suffix_dedup_removes_what_a_smaller_id_holds(docs, texts, nothing, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "count_blocks", lambda _: 8)
    got = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs).collect()}
    first = {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if first.setdefault(data[k : k + 50], i) < i:
                gone[k : k + 50] = b"\1" * 50
        assert bytes(got[i].kept) == bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert [(s.start, s.end) for s in got[i].removed] == [m.span() for m in re.finditer(b"\1+", bytes(gone))]
    assert suffix_dedup.remove_repeats(nothing).count() == 0


def test_near_duplicates_are_the_components_of_all_similar_pairs(docs, texts, nothing):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}
    assert jaccard_join.near_duplicates(nothing).count() == 0


def test_line_dedup_keeps_lines_in_the_smallest_id(spark, docs, nothing):
    rows = [(1, "  Shared line one \nown\nown"), (2, "shared LINE one\nshort"), (3, None), (4, "short\nÉshared line\nshared line one"), (5, "éshared line"), (None, "shared line one")]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 3, 0), 2: ("short", 2, 1), 3: (None, 1, 0), 4: ("short\nÉshared line", 3, 1), 5: ("éshared line", 1, 0), None: ("shared line one", 1, 0)}
    assert line_dedup.drop_repeated_lines(docs).count() == docs.count()
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


def test_chat_logs_fold_and_read_back(spark):
    events = [
        (1, 0, "message", "user", "<turn user>hi</turn>\n\\l"), (1, 1, "message", "assistant", "Hel"), (1, 2, "delta", "assistant", "lo"),
        (1, 3, "regenerate", "assistant", None), (1, 4, "delta", "assistant", "Good "), (1, 5, "delta", "assistant", "day>"),
        (1, 6, "message", "user", "thx"), (1, 7, "edit", "user", "thanks"), (2, 0, None, None, None),
    ]
    turns = chat.fold_events(spark.createDataFrame(events, "conv_id long, seq long, kind string, role string, text string"))
    rows = {r.conv_id: r for r in chat.render_chat(turns).select("*", chat.read_chat(F.col("formatted")).alias("turns")).collect()}
    assert [tuple(t) for t in rows[1].turns] == [("user", events[0][4]), ("assistant", "Good day>"), ("user", "thanks")]
    assert [rows[1].formatted[s.start : s.end] for s in rows[1].loss_spans] == ["Good day\\g"]
    assert [tuple(t) for t in rows[2].turns] == [("", "")] and rows[2].loss_spans == []


def test_repeated_messages_are_turns_of_their_own(spark):
    # Made-up turns, each twice in the log.
    messages = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (1, 1, "assistant", "yes")]
    row = chat.chat_report(spark.createDataFrame(messages, "conv_id long, turn long, role string, text string")).first()
    assert (row.n_turns, row.loss_chars) == (4, 6)
    assert row.turns_sha256 == hashlib.sha256(b"user\nhi\nuser\nhi\nassistant\nyes\nassistant\nyes\n").hexdigest()


def test_secrets_by_pattern_and_by_token_efficiency(spark, nothing):
    # Credentials made up for the test.
    key, digest, name = "Zk9qX2vB7tR4mW8pL3nQ6yHd", "D41D8CD98F00B204E9800998ECF8427E", "report_2024_final_version_v2"
    text = f"Password = 'abc123' token=abc AKIA{'A1' * 8} {'0f' * 12} {key} {digest} {name}"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    got = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.secrets] for r in secrets.scan_secrets(rows).collect()}
    assert got == {1: [("assign", "Password = 'abc123"), ("access", "AKIA" + "A1" * 8), ("hex", "0f" * 12), ("random", key)], 2: [], 3: []}
    assert secrets.scan_secrets(nothing).count() == 0


def test_top_k_is_exact_with_ties_repeats_and_gaps(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "_GROUP_ROWS", 40)
    rng = random.Random(1)
    rows = [(i, [rng.randint(-3, 3) + 40 * (i % 3) for _ in range(4)]) for i in range(300)] + [(300, None), (301, [1, None]), (302, []), (5, None)]
    rows += [rows[7], rows[10]]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = sorted(tuple(r) for r in topk_search.top_k(vectors, F.col("vec_id") % 10 == 0, k=6).collect())
    able = {i: v + [0] * (4 - len(v)) for i, v in rows if v is not None and None not in v}
    want = []
    for q in (i for i in able if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(able[q], v, strict=True)), i) for i, v in able.items() if i != q)[:6]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert got == sorted(want)
    assert topk_search.top_k(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_packing_pads_least_and_fills_batches(docs, texts, nothing):
    rows = packing.pack_documents(docs, buckets=4, batch_tokens=1000, slice_rows=7).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: max(1, len((t or "").encode())) for i, t in enumerate(texts)}
    assert len({(r.padded_to, r.batch, r.place) for r in rows}) == len(rows) and len({r.padded_to for r in rows}) <= 4
    for r in rows:
        assert r.n_tokens <= r.padded_to and r.place < max(1, 1000 // r.padded_to)
    edges, counts = [1, 4, 5, 9, 20, 21], [5, 1, 7, 2, 1, 3]
    cost = lambda bounds: sum(n * min(b for b in bounds if b >= e) for e, n in zip(edges, counts, strict=True))
    best = min(cost({a, b, 21}) for a in edges for b in edges)
    assert cost(packing.best_boundaries(edges, counts, 3)) == best
    assert packing.pack_documents(nothing).count() == 0


def test_long_documents_are_padded_to_real_lengths(spark):
    rows = packing.pack_documents(spark.createDataFrame([(1, 1001), (2, 1003), (3, 70001)], "doc_id long, n long"), F.col("n"), buckets=3)
    assert all(r.padded_to == r.n_tokens for r in rows.collect())


def test_leaks_are_found_verbatim_and_reworded(spark, nothing):
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(2000)]
    item = rng.choices(words, k=30)
    reworded = [*item[:4], "other", *item[6:12], "words", "here", *item[15:]]
    plain = [rng.choices(words, k=200) for _ in range(200)]
    texts = [" ".join(t) for t in plain]
    texts[3] = " ".join([*plain[3][:90], *item, *plain[3][90:]]).upper()
    texts[8] = " ".join([*reworded, *plain[8]])
    rows = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, " ".join(rng.choices(words, k=30)))], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(rows, benchmark).collect()} == {(3, 1), (8, 1)}
    assert decontaminate.find_leaks(nothing, benchmark).count() == 0
    assert decontaminate.find_leaks(rows, benchmark.limit(0)).count() == 0


def test_short_and_reworded_leaks_are_found_inside_long_documents(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(3000)]
    items = {k: rng.choices(words, k=n) for k, n in enumerate([6, 8, 10, 12, 16, 20, 30] * 6)}
    texts, expected = [], set()
    for k, item in items.items():
        # Made-up rewording: every third word is another one, but for the answer at the end.
        reworded = [rng.choice(words) if j % 3 == 1 and j < len(item) - 5 else word for j, word in enumerate(item)]
        for leak in (item, reworded):
            text = rng.choices(words, k=400)
            at = rng.randrange(400)
            expected.add((len(texts), k))
            texts.append(" ".join([*text[:at], *leak, *text[at:]]))
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in items.items()], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(rows, benchmark).collect()} == expected


def test_paraphrases_without_their_answer_are_found_by_latent_similarity(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(3000)]
    items = [rng.choices(words, k=n) for n in (18, 24, 30, 40, 55) * 12]
    texts = [rng.choices(words, k=300) for _ in range(400)]
    for k, item in enumerate(items):
        # Made-up paraphrase: every third word is another one, the answer's too.
        at = rng.randrange(300)
        texts[k][at:at] = [rng.choice(words) if j % 3 == len(item) % 3 else word for j, word in enumerate(item)]
    rows = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = decontaminate.find_leaks(rows, benchmark).collect()
    assert all(r.doc_id == r.item_id and r.alike >= 0.35 and not r.answered for r in found)
    assert len(found) >= 0.9 * len(items)


def test_no_stretch_that_meets_the_rule_is_passed_over():
    rng = random.Random(8)
    words = [f"w{k}" for k in range(40)]
    items = [rng.choices(words, k=rng.randint(1, 14)) for _ in range(40)]
    texts = [rng.choices(words, k=rng.randint(0, 120)) for _ in range(60)]
    expected = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            for at in range(0, len(text), len(item)):
                stretch, answer = text[at : at + 3 * len(item)], item[-5:]
                shared = decontaminate.common_words(item, stretch) / len(item)
                answered = any(stretch[j : j + len(answer)] == answer for j in range(len(stretch)))
                if shared >= 0.75 or shared >= 0.5 and answered:
                    before = expected.get((d, i), (0, False))
                    expected[d, i] = max(before[0], shared), before[1] or answered
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": [" ".join(t) for t in texts]})
    search = decontaminate._search([*range(len(items))], [" ".join(i) for i in items], 0.75, 0.5, 5)
    found = [r for out in search(iter([batch])) for r in out.to_pylist()]
    assert {(r["doc_id"], r["item_id"]): (r["shared"], r["answered"]) for r in found} == expected


def test_classifiers_on_held_out_rows(spark, small_dir, nothing):
    medium = small_dir.replace("sf0.001", "sf0.1")
    known = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang")
    rows = language.language_report(spark, medium).where("held_out").join(known, "doc_id").select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    labels = spark.read.parquet(f"{medium}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.toxicity_report(spark, medium).where("held_out").join(labels, "doc_id").collect()
    caught = [r.predicted for r in rows if r.toxic == 1]
    blamed = [r.predicted for r in rows if r.toxic == 0]
    assert sum(caught) > 0.6 * len(caught) and sum(blamed) < 0.03 * len(blamed)


def test_classifiers_without_examples_or_text(spark, docs, nothing):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    assert toxicity.drop_toxic(docs, model).count() == docs.count()
    unknown = language.train(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in language.identify(docs, unknown).collect()} == {"und"}
    assert language.identify(nothing, unknown).count() == 0


def test_digests_of_kept_text(spark, small_dir):
    row = line_dedup.line_dedup_report(spark, small_dir).where("doc_id = 0").first()
    text = spark.read.parquet(f"{small_dir}/documents.parquet").where("doc_id = 0").first().text
    assert row.n_dropped == 0 and row.kept_sha256 == hashlib.sha256(text.encode()).hexdigest()
