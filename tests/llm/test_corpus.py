"""Corpus operators against brute force, exact round trips and held-out accuracy, odd rows included."""

import hashlib
import math
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from shoprec.llm import chat, decontaminate, katz, language, lines, minmax, mixing, passages, quality, tokens
from shoprec.llm.align import common_length
from shoprec.llm.words import hash_words
from shoprec.session import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Made-up words, so that nothing here reads like real text.
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefghij", k=RANDOM.randint(2, 7))) for _ in range(3000)]


def text(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def changed(value, every, offset=3):
    words = value.split(" ")
    words[offset::every] = ["changed"] * len(words[offset::every])
    return " ".join(words)


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "a", 0) for i, t in enumerate(texts)], SCHEMA)


def test_words_split_at_blanks_only():
    got = hash_words(pa.array(["  a\tB c ", None, "", "a b é", "b" * 9000 + " b"]))
    assert [len(got.of(i)) for i in range(len(got))] == [3, 0, 0, 2, 2]
    assert got.of(0)[1] == got.of(4)[1]


def test_token_counts_equal_the_tokenizer():
    vocabulary = ["▁", "a", "b", "ab", "ba", "▁a", "▁ab", "aba", "▁▁", "bab"]
    scores = {p: float(-s) for p, s in zip(vocabulary, [9, 5, 5, 7, 7, 8, 9, 12, 11, 12], strict=True)}
    bytes_ = [(f"<0x{i:02X}>", -99.0) for i in range(256)]
    exact = Tokenizer(models.Unigram([("<unk>", -99.0), *scores.items(), *bytes_], 0, True))
    counter = tokens.UnigramCounter(scores | {"q": -99.0})  # the same lowest score
    for seed in range(300):
        value = "".join(random.Random(seed).choices("aab  é\n", k=seed % 40))
        want = len(exact.encode("▁" + value.replace(" ", "▁")).ids) if value else 0
        assert counter.count(value) == want, value
    assert counter.count(None) == 0


def test_language_is_found_and_narrow_margins_rejected(spark):
    rows = [(i, " ".join(random.Random(i).choices(WORDS[:300] if i % 2 else WORDS[300:600], k=60)), "xy"[i % 2])
            for i in range(400)]
    known = language.learn(spark.createDataFrame(rows[:300], "doc_id long, text string, lang string"))
    tried = spark.createDataFrame([*rows[300:], (1000, None, None), (1001, "12 !", None)], "doc_id long, text string, lang string")
    got = tried.select("doc_id", "lang", language.identify(F.col("text"), known).alias("l")).collect()
    assert sum(r.l.lang == r.lang for r in got[:100]) >= 98
    assert [(r.l.lang, r.l.score, r.l.accepted) for r in got[100:]] == [("und", 0.0, False)] * 2
    assert language.learn(tried.limit(0)).content == {}


def test_near_duplicates_equal_brute_force(spark):
    base = text(120, 1)
    texts = [base, base, changed(base, 60), changed(base, 24), changed(base, 24, 9), text(120, 2), None, "", "one two",
             "One  two", *[changed(base, 40, k) for k in range(30)]]
    shingles = []
    for t in texts:
        w = (t or "").lower().split()
        shingles.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(shingles):
            for j, b in enumerate(shingles):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = {r.doc_id: r for r in minmax.near_duplicates(documents(spark, texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == label
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in shingles]
    assert minmax.near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_repeated_lines_keep_the_first(spark):
    line, other = text(40, 3), text(40, 4)
    got = {r.doc_id: r for r in lines.repeated_lines(documents(
        spark, [f"{line}\n{other}", f"!\n{line.upper()}", f"{changed(line, 60)}\n\nnew words", None, ""])).collect()}
    assert {k: (v.n_lines, v.repeated) for k, v in got.items()} == {0: (2, []), 1: (1, [1]), 2: (2, [0])}


def similar_to_earlier(texts):
    """Texts with an edit similarity of 0.9 or more to an earlier one, by comparing all pairs."""
    return {i for i, a in enumerate(texts) if any(2 * common_length(a, b) >= 0.9 * (len(a) + len(b)) for b in texts[:i])}


def replaced(words, rng):
    for at in rng.sample(range(len(words)), max(1, len(words) // 12)):
        words[at] = rng.choice(WORDS)


def mistyped(words, rng):
    for at in range(3, len(words), 4):
        letter = rng.randrange(len(words[at]))
        words[at] = words[at][:letter] + rng.choice("xyz") + words[at][letter + 1:]


@pytest.mark.parametrize("change, least", [(replaced, 0.95), (mistyped, 0.9)])
def test_similar_lines_of_any_length_are_found(spark, change, least):
    texts = []
    for n in range(8, 41):
        for seed in range(4):
            words = text(n, 1000 * n + seed).split(" ")
            texts.append(" ".join(words))
            change(words, random.Random(seed))
            texts.append(" ".join(words))
    want = similar_to_earlier(texts)
    got = {r.doc_id for r in lines.repeated_lines(documents(spark, texts)).collect() if r.repeated}
    # Signatures are random, so a few similar lines may be missed; others are never taken for similar.
    assert len(want) > 80 and got <= want and len(got) >= least * len(want)


def test_common_length_equals_the_plain_recursion():
    pick = random.Random(8)
    for _ in range(500):
        a = pick.choices("abc", k=pick.randrange(14))
        b = [pick.choice("abcd") if pick.random() < 0.2 else x for x in a] + pick.choices("abc", k=pick.randrange(3))
        row = [0] * (len(b) + 1)
        for x in a:
            diagonal = 0
            for j, y in enumerate(b, 1):
                diagonal, row[j] = row[j], diagonal + 1 if x == y else max(row[j], row[j - 1])
        assert common_length(a, b) == row[-1]


def test_links_of_a_bucket_span_its_groups():
    pick = random.Random(4)
    for n in (2, 9, 60):
        links = [(pick.randrange(n), pick.randrange(n), pick.randrange(5)) for _ in range(2 * n)]
        i, j, apart = (np.array(x) for x in zip(*links, strict=True))
        group = list(range(n))
        weight = 0
        for a, b, d in sorted(links, key=lambda x: x[2]):  # one link after the other
            if group[a] != group[b]:
                weight += d
                group = [group[a] if g == group[b] else g for g in group]
        chosen = lines.spanning_links(n, i, j, apart)
        assert len(chosen) == n - len(set(group)) and apart[chosen].sum() == weight


def test_unrelated_lines_rarely_meet():
    """Comparisons must not grow with the square of the corpus: a line meets a few others, out of tens of thousands."""
    many = [text(40, seed) for seed in range(20000)]
    entries = lines._entries(np.arange(len(many)), many)
    met = np.unique(entries["bucket"], return_counts=True)[1].astype(float)
    assert (met * (met - 1)).sum() < 40 * len(many)
    assert len(lines.bucket_links(entries)) < len(many) // 100


def test_small_and_large_buckets_hold_the_same_groups_together(monkeypatch):
    similar = [changed(text(60, seed // 6), 30, seed % 6) for seed in range(600)]
    entries = lines._entries(np.arange(len(similar)), similar)

    def groups():
        group = np.arange(len(similar))
        for a, b in lines.bucket_links(entries):
            group[group == group[a]] = group[b]
        return {tuple(np.flatnonzero(group == g)) for g in group}

    together = groups()
    monkeypatch.setattr(lines, "FEW", 1)
    assert together == groups() and len(together) == 100


def test_short_lines_with_one_changed_word_are_found(spark):
    texts = ["international conference proceedings", "international conferense proceedings", "an international conference proceedings",
             "entirely different words", "one", "", None]
    got = {r.doc_id for r in lines.repeated_lines(documents(spark, texts)).collect() if r.repeated}
    assert got == {1, 2}


def test_marks_hold_every_place_without_a_second_python_step(spark, monkeypatch):
    places = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919).alias("at"), (F.col("id") % 90).cast("int").alias("line"))
    want = np.zeros(lines._MARKS, bool)
    want[lines._cells_of(np.arange(5000) * 7919, np.arange(5000) % 90)] = True
    # Row-based steps need a Python process of their own beside that of the Arrow step.
    monkeypatch.setattr(type(places), "rdd", property(lambda df: pytest.fail("rows pass through a second Python process")))
    assert np.array_equal(np.unpackbits(lines._mark(places)).astype(bool), want)
    assert not lines._mark(places.limit(0)).any()


def test_hashing_words_needs_little_memory_beside_the_text():
    texts = pa.array(["some words of text " * 20_000] * 10)
    tracemalloc.start()
    try:
        hash_words(texts)
        assert tracemalloc.get_traced_memory()[1] < 8 * texts.nbytes
    finally:
        tracemalloc.stop()


def test_lines_are_cut_out_by_number(spark):
    rows = spark.createDataFrame([("a\n\nb\nc", [0, 2]), ("a\nb", None), (None, [0]), ("a", [0])], "t string, n array<int>")
    got = [r.x for r in rows.select(lines.without_lines(F.col("t"), F.col("n")).alias("x")).collect()]
    assert got == ["\nc", "a\nb", None, ""]


def test_fuzzy_passages_are_found(spark):
    shared = text(80, 6)
    texts = [f"{text(50, 7)} {shared}", f"{shared} {text(30, 8)}", f"{text(9, 9)} {changed(shared, 80, 40)}", text(200, 10), None, "x"]
    got = {r.doc_id: r for r in passages.repeated_passages(documents(spark, texts)).collect()}
    assert set(got) == {1, 2} and {r.other_id for r in got.values()} == {0}
    assert (got[1].from_word, got[1].to_word, got[1].other_from, got[1].other_to) == (0, 80, 50, 130)
    assert common_length("abcde", "xbdez") == 3


def passage_cases(kind, n):
    """Earlier documents, and a later one with the word ranges in which it repeats them; all words are made up."""
    around = lambda value, k: f"{text(40, 10 * n + k)} {value} {text(40, 10 * n + k + 1)}"
    if kind == "twice":
        shared = text(60, 7000 + n)
        return [around(shared, 0)], f"{around(shared, 2)} {around(shared, 4)}", [(40, 100), (180, 240)]
    if kind == "halves":
        shared = text(70, 7000 + n)
        parts = [" ".join(shared.split()[:35]), " ".join(shared.split()[35:])]
        return [around(parts[0], 0), around(parts[1], 2), around(shared, 4)], around(shared, 6), [(40, 110)]
    words, every = kind
    shared = text(words, 7000 + n)
    return [around(shared, 0)], around(changed(shared, every, every // 2), 2), [(40, 40 + words)]


@pytest.mark.parametrize("kind", [(60, 20), (60, 15), (100, 12), (60, 8), "twice", "halves"])
def test_changed_repeated_and_assembled_passages_are_found(spark, kind):
    cases = [passage_cases(kind, n) for n in range(100)]
    texts = [t for earlier, _, _ in cases for t in earlier]
    want = {(len(texts) + i, *span) for i, (_, _, spans) in enumerate(cases) for span in spans}
    got = [(r.doc_id, r.from_word, r.to_word) for r in passages.repeated_passages(documents(spark, texts + [t for _, t, _ in cases])).collect()]
    near = lambda a, b: a[0] == b[0] and abs(a[1] - b[1]) <= 10 and abs(a[2] - b[2]) <= 10
    assert sum(any(near(w, g) for g in got) for w in want) >= 0.97 * len(want)
    # Long passages may come in overlapping parts, but nothing outside of them is reported.
    assert all(any(w[0] == g[0] and w[1] - 10 <= g[1] and g[2] <= w[2] + 10 for w in want) for g in got if g[0] >= len(texts))


@pytest.mark.parametrize("part_words", [decontaminate.PART_WORDS, 30])
def test_benchmark_windows_equal_brute_force(spark, part_words):
    items = [(1, text(40, 11)), (2, text(40, 11)), (3, "short item"), (4, None), (5, text(13, 12))]
    texts = [f"{text(20, 13)}, {items[0][1]}!", "a short\nitem b", f"{text(300, 14)} {' '.join(items[0][1].split()[5:18])}",
             items[4][1], text(12, 12), None, "short items"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.with_benchmark(documents(spark, texts), benchmark, "b", part_words=part_words).orderBy("doc_id").collect()
    windows = [(str(i), [t.split()[k:k + 13] for k in range(max(1, len(t.split()) - 12))]) for i, t in items if t]
    for row, value in zip(got, texts, strict=True):
        words = (value or "").replace(",", "").replace("!", "").lower().split()
        hit, found = set(), set()
        for item, runs in windows:
            for run in runs:
                for at in range(len(words)):
                    if words[at:at + len(run)] == run:
                        hit.update(range(at, at + len(run)))
                        found.add(item)
        assert (row.b.n_words, row.b.n_hit, row.b["items"]) == (len(words), len(hit), sorted(found))
    assert got[1].b.cleaned == "a b" and got[2].b.cleaned is None


def plain_language_model(texts):
    """Score of a text and the probabilities after a word, from plain dictionaries of all words and pairs."""
    runs = [["<", *(t or "").lower().split(), ">"] for t in texts]
    words = Counter(w for run in runs for w in run[1:])
    pairs = Counter(p for run in runs for p in zip(run, run[1:]))
    total, times = sum(words.values()), words | {"<": len(texts)}
    kept = lambda counts: (lambda d: {k: n * d[min(n, 6)] for k, n in counts.items()})(katz.discounts(Counter(counts.values())))
    new = max(Counter(words.values())[1], 1) / (total + 1)
    own = kept(words)
    alone = {w: v * (1 - new) / sum(own.values()) for w, v in own.items()}
    paired = {(a, b): v / (times[a] + 1) for (a, b), v in kept(pairs).items()}
    left = {a: (1 - sum(q for (x, _), q in paired.items() if x == a)) / (1 - sum(alone[b] for x, b in paired if x == a))
            for a in {a for a, _ in paired}}
    chance = lambda a, b: paired.get((a, b)) or left.get(a, 1.0) * alone.get(b, new)

    def score(value):
        run = ["<", *(value or "").lower().split(), ">"]
        return (len(run) - 1, sum(w in words for w in run[1:]), sum(math.log10((words[w] + 1) / (total + len(words) + 1)) for w in run[1:]),
                sum(math.log10(chance(*p)) for p in zip(run, run[1:])))
    return score, lambda a: sum(chance(a, b) for b in words) + left.get(a, 1.0) * new


@pytest.mark.parametrize("frequent", [katz.FREQUENT, 0.004, 1.0])
def test_language_model_equals_plain_counts_whatever_tasks_hold(spark, frequent):
    texts = [" ".join(random.Random(s).choices(WORDS[:200], weights=range(200, 0, -1), k=40)) for s in range(60)] + [None, "", "A a\tÉ"]
    tried = [*texts[:20], "never seen", None, f"{WORDS[0]} unknown {WORDS[1]}", "a A a"]
    plain, total_after = plain_language_model(texts)
    assert all(total_after(w) == pytest.approx(1.0) for w in ["<", *WORDS[:20]])
    model = katz.train(documents(spark, texts), frequent=frequent)
    got = {r.doc_id: r for r in katz.score(documents(spark, tried), model).collect()}
    for i, value in enumerate(tried):
        assert (got[i].n_tokens, got[i].n_known, got[i].base_score, got[i].score) == pytest.approx(plain(value)), value
    nothing = katz.train(documents(spark, texts).limit(0))
    assert katz.score(documents(spark, ["a b", None]), nothing).count() == 2


def test_language_model_keeps_pairs_packed_in_groups(spark):
    texts = [" ".join(random.Random(s).choices(WORDS, k=200)) for s in range(40)]
    pairs = len({p for t in texts for p in zip(["<", *t.split()], [*t.split(), ">"])})
    groups = katz.train(documents(spark, texts)).pairs.collect()
    assert len(groups) <= katz.GROUPS < pairs / 10
    assert sum(len(r[name]) for r in groups for name in ("word", "before", "n")) <= 15 * pairs + 3 * len(groups)


def test_tables_can_free_their_shuffle_files(spark):
    files = lambda: spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()
    before = files()
    counts = materialize(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts", free_shuffles=True)
    for _ in range(50):
        if files() <= before:
            break
        time.sleep(0.2)
    assert files() <= before and counts.count() == 7


def test_mix_meets_quotas_and_repeats_only_when_needed(spark):
    rows = [(i, [["a"], ["b"], ["a", "b"], None][i % 4], 10 + i % 7) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long")
    got = {r.doc_id: r.repeats for r in mixing.mix(docs, {"a": 9000, "b": 12000}).collect()}
    assert abs(sum(got[i] * size for i, _, size in rows) - 21000) <= 20
    assert max(got.values()) <= 3 and not any(got[i] for i in range(3, 2000, 4))
    assert got == {r.doc_id: r.repeats for r in mixing.mix(docs.repartition(7), {"a": 9000, "b": 12000}).collect()}
    assert mixing.capped_targets({"a": 10, "b": 90}, {"a": 5, "b": 1}) == {"a": 30.0, "b": 70.0}
    assert mixing.route([(["a"], 10), (["a", "b"], 10)], {"a": 10, "b": 10}) == [10, 10]


def test_chat_examples_read_back_exactly(spark):
    # Invented turns that contain control marks and escapes of them.
    rows = [(1, 0, "user", "<|end|> \\ <\\|"), (1, 1, "assistant", "</s>[INST] <\\\\|text|>"), (1, 2, "user", "x"),
            (2, 0, None, None), (2, None, "system", "a\nb"), (3, 0, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(chat.reply_examples(turns)).collect()}
    for conv in (1, 2, 3):
        own = sorted(((t is not None, t or 0), r or "", x or "") for c, t, r, x in rows if c == conv)
        whole = "".join(f"{r}\n{x}\n" for _, r, x in own)
        loss = "".join(x for _, r, x in own if r == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(own), hashlib.sha256(whole.encode()).hexdigest())
        assert got[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_quality_fences_follow_the_group(spark):
    plain = [(i, text(60, i), "en", "abc"[i % 3], 0) for i in range(600)]
    noisy = [(1000, " ".join("#|$" for _ in range(60)), "en", "a", 0), (1001, None, None, None, 0), (1002, "", "en", None, 0)]
    docs = spark.createDataFrame(plain + noisy, SCHEMA)
    measured = docs.select("doc_id", "lang", "source", quality.measure(F.col("text")).alias("m")).select("doc_id", "lang", "source", "m.*")
    broken = {r.doc_id: r.broken_rules for r in quality.judge(measured, quality.thresholds(measured)).collect()}
    assert "symbols_per_word" in broken.pop(1000) and not any(broken.values()) and len(broken) == 602
    assert quality.repeated_words(hash_words(pa.array(["a b c d e f g h x a b c d e f g h"])).hashes) == 16


def plain_measures(value):
    """(words, their letters, symbols, repeated lines, words in repeated windows) by comparing everything with everything."""
    cut = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)
    words, lines_ = cut(value or ""), [x for x in (value or "").split("\n") if cut(x)]
    windows = [words[i:i + 8] for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), sum(value.count(c) for c in "#*$%&|<>") if value else 0,
            sum(x in lines_[:i] for i, x in enumerate(lines_)), len(repeated))


def test_quality_measures_equal_brute_force(spark):
    pick = random.Random(21)
    texts = ["".join(pick.choice(["a", "b", "é#"]) + pick.choice([" ", " ", " ", "\n", "\t", " \n"]) for _ in range(pick.randrange(90)))
             for _ in range(120)] + [None, "", " \n\n ", "a\u00a0b\u2028c |", "x" * 5000, "a b c d e f g h " * 2]
    got = documents(spark, texts).select("doc_id", quality.measure(F.col("text")).alias("m")).orderBy("doc_id").collect()
    for row, value in zip(got, texts, strict=True):
        m = row.m
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == plain_measures(value), value


def test_junk_in_a_tenth_of_a_source_is_rejected(spark):
    # Made-up junk: symbols, and short lines over and over.
    junk = ["#|$ " * 60, "one two\n" * 30]
    docs = documents(spark, [junk[i // 10 % 2] if i % 10 == 0 else text(60, i) for i in range(400)])
    measured = docs.select("doc_id", "lang", "source", quality.measure(F.col("text")).alias("m")).select("doc_id", "lang", "source", "m.*")
    broken = {r.doc_id: r.broken_rules for r in quality.judge(measured, quality.thresholds(measured)).collect()}
    assert {i for i, rules in broken.items() if rules} == set(range(0, 400, 10))
    assert "symbols_per_word" in broken[0] and {"repeated_lines", "repeated_words"} <= set(broken[10])
