"""Each text operator against a brute-force version, on small rows made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from credence.llm import (
    decontamination, embedding_links, html_text, language_model, line_dedup, mixing, near_duplicates, repeated_passages,
    spelling_bits, token_counts, toxicity,
)
from credence.llm.groups import connected_groups

RANDOM = random.Random(7)
VOCABULARY = [f"w{k}" for k in range(400)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, id string"


def prose(n: int) -> str:
    return " ".join(RANDOM.choice(VOCABULARY) for _ in range(n))


def documents(spark, texts, sources=None):
    """Rows with extra columns whose names also occur inside the operators."""
    rows = [(k, t, "en", sources[k] if sources else "a", len(t or ""), 1, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [None, "", "  \n\t ", "one", "\x0b\x0cé ü", prose(3000)]


def test_repeated_passages_match_brute_force(spark):
    shared, window = prose(60), 5
    texts = [*ODD_TEXTS, shared, prose(20) + " " + shared, shared, "a b " * 30, prose(4), *(prose(40) for _ in range(10))]
    texts += [f"{prose(3)} {' '.join(shared.split()[10:20])} {prose(3)}" for _ in range(20)]
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    got = {r["doc_id"]: r for r in repeated_passages.without_repeated_passages(documents(spark, texts), window).collect()}
    for k, w in enumerate(words):
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone).decode()
        assert (got[k]["n_words"], got[k]["n_removed"], got[k]["kept"]) == (len(w), len(gone), kept)


def test_crowded_shards_are_cut_into_windows_with_equal_result(spark, monkeypatch):
    common = prose(12)
    docs = documents(spark, [f"{prose(8)} {common} {prose(8)}" for _ in range(40)] + [common])
    plain = repeated_passages.without_repeated_passages(docs, 8).orderBy("doc_id").collect()
    monkeypatch.setattr(repeated_passages, "MAX_PASSAGES", 3)
    assert repeated_passages.without_repeated_passages(docs, 8).orderBy("doc_id").collect() == plain


def test_bag_signatures_estimate_weighted_similarity():
    pairs, wanted = [], []
    for _ in range(200):
        a = prose(150).split()
        a += a[:6] * RANDOM.choice([0, 20])
        b = list(a)
        for _ in range(RANDOM.randint(0, 8)):
            b[RANDOM.randrange(len(b))] = "new"
        pairs += [" ".join(a), " ".join(b)]
        wanted.append(near_duplicates.bag_similarity(*map(near_duplicates.text_bag, pairs[-2:])))
    hashes, offsets = near_duplicates._words(pa.array(pairs))
    shingles = near_duplicates.shingle_hashes(hashes, offsets, near_duplicates.SHINGLE_WORDS)
    signatures = near_duplicates.bag_signatures(*shingles, len(pairs))
    assert abs((signatures[::2] == signatures[1::2]).mean(axis=1) - wanted).mean() < 0.05


def components(n, links):
    group = list(range(n))
    for _ in range(n):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_near_duplicates_match_brute_force(spark):
    base = prose(300).split()
    copies = []
    for k in range(25):  # a chain: each differs from the one before by a word
        base[(k * 11) % 300] = f"changed{k}"
        copies.append(" ".join(base))
    texts = [*ODD_TEXTS, *copies, copies[0], copies[3].upper(), "one two", "One two", *(prose(100) for _ in range(20))]
    bags = [near_duplicates.text_bag(t.lower()) if t and t.split() else Counter() for t in texts]
    links = [
        (a, b) for a in range(len(texts)) for b in range(a)
        if bags[a] and bags[b] and near_duplicates.bag_similarity(bags[a], bags[b]) >= 0.8
    ]
    got = {r["doc_id"]: r["group_id"] for r in near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()}
    assert [got[k] for k in range(len(texts))] == components(len(texts), links)


def test_a_row_without_id_does_not_part_the_copies_of_its_text(spark):
    text = prose(30)
    docs = spark.createDataFrame([(None, text), (1, text), (2, text)], "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates.near_duplicate_groups(docs).collect()} == {(None, 1), (1, 1), (2, 1)}
    assert {r["doc_id"] for r in near_duplicates.without_near_duplicates(docs).collect()} == {None, 1}


def test_near_copies_that_differ_from_their_leader_are_linked_block_by_block(spark, monkeypatch):
    base, texts = prose(120).split(), []
    for _ in range(90):
        words = list(base)
        for _ in range(RANDOM.randint(0, 9)):
            words[RANDOM.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    bags = [near_duplicates.text_bag(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if near_duplicates.bag_similarity(bags[i], bags[j]) >= 0.8]
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 10)
    got = {r["doc_id"]: r["group_id"] for r in near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()}
    assert [got[k] for k in range(len(texts))] == components(len(texts), links)


def test_connecting_links_join_each_group_once():
    shingles = np.array([1, 1, 2, 3, 1, 1, 2, 3, 1, 2, 3, 9, 7, 8], dtype=np.uint64)
    owner = np.repeat([0, 1, 2, 3], [4, 4, 3, 3])
    elements, owner = near_duplicates.bag_elements(shingles, owner)
    link = lambda threshold: near_duplicates.connecting_links(elements, np.bincount(owner), np.arange(4), np.ones(4, dtype=bool), threshold)
    assert link(0.8) == [(0, 1)]
    assert sorted(link(0.75)) == [(0, 1), (0, 2)]


def test_connected_groups_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (102, 101)], "a long, b long")
    groups = {r["id"]: r["group"] for r in connected_groups(links).collect()}
    assert groups == {**dict.fromkeys(range(61), 0), **dict.fromkeys((100, 101, 102), 100)}


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = rng.standard_normal((300, 16))
    rows[50:90] = rows[50] + 0.05 * rng.standard_normal((40, 16))
    rows[100] = rows[101] * 3
    rows[102] = rows[103] = 1e300 * np.ones(16)
    vectors = [r.tolist() for r in rows] + [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    unit = (rows / np.abs(rows).max(axis=1, keepdims=True))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    links = [(a, b) for a, b in zip(*np.nonzero(near)) if a != b]
    group = components(len(vectors), links)
    data = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = {r[0]: tuple(r)[1:] for r in embedding_links.link_embeddings(data).collect()}
    for k in range(len(vectors)):
        assert got[k] == (near[k].sum() - 1 if k < 300 else 0, group[k])


def test_dense_groups_of_vectors_are_linked_with_each_other(spark):
    # Two groups of nine near copies; every vector has more near copies than its list of neighbours holds.
    rng = np.random.default_rng(2)
    centres = np.zeros((2, 16))
    centres[:, 0], centres[1, 1] = (1, 0.92), np.sqrt(1 - 0.92**2)
    rows = np.repeat(centres, 9, axis=0) + 1e-4 * rng.standard_normal((18, 16))
    data = spark.createDataFrame([(k, r.tolist()) for k, r in enumerate(rows)], "vec_id long, embedding array<double>")
    assert {tuple(r)[1:] for r in embedding_links.link_embeddings(data).collect()} == {(17, 0)}


def test_lone_pairs_among_many_vectors_are_linked(spark, monkeypatch):
    # As many planes as a table 128 times as large would get.
    monkeypatch.setattr(embedding_links, "SIDE", 1)
    rng = np.random.default_rng(3)
    rows = np.linalg.qr(rng.standard_normal((3000, 64, 2)))[0].transpose(0, 2, 1)
    rows[:60, 1] = 0.905 * rows[:60, 0] + np.sqrt(1 - 0.905**2) * rows[:60, 1]
    vectors = [*rows[:, 0], *rows[:60, 1]]
    data = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r[0]: tuple(r)[1:] for r in embedding_links.link_embeddings(data).where("n_links > 0").collect()}
    assert got == {k + start: (1, k) for k in range(60) for start in (0, 3000)}


@pytest.mark.parametrize("planes", [0, 5, 13, 17])
def test_more_planes_get_more_tables(planes):
    chance = (1 - np.arccos(0.9) / np.pi) ** planes
    assert 1 - (1 - chance) ** embedding_links.tables_needed(planes, 0.9) >= 0.99


def test_language_model_beats_word_frequencies_on_held_out_texts(spark):
    # Two made-up languages with words of their own.
    north, south = ([f"{a}{b}{c}" for a in x for b in y for c in x] for x, y in (("bdgk", "aeiou"), ("lmnr", "áéíóú")))
    texts = [" ".join(RANDOM.choice(RANDOM.choice([north, south]) if k % 50 == 0 else (north, south)[k % 2]) for _ in range(80)) for k in range(400)]
    scores = language_model.score_texts(documents(spark, [*texts, None, ""]), F.col("doc_id") % 7 == 2).toPandas().set_index("doc_id")
    trained = [(t or "").split() for k, t in enumerate([*texts, None, ""]) if k % 7 != 2]
    counts = Counter(w for t in trained for w in [*t, "\n"])
    n, v = sum(counts.values()), len(counts)
    for k, text in enumerate(texts[:30]):
        tokens = [*text.split(), "\n"]
        base = sum(np.log10((counts[w] + 1) / (n + v + 1)) for w in tokens)
        assert scores.loc[k, "base_score"] == pytest.approx(base)
        assert (scores.loc[k, "n_tokens"], scores.loc[k, "n_known"]) == (len(tokens), sum(w in counts for w in tokens))
    held = scores[scores["held_out"]]
    assert (scores["train_tokens"] == n).all() and held["score"].sum() > held["base_score"].sum()
    assert (scores["score"] < 0).all()


def test_mixed_bits_tell_how_often_words_come():
    """Words in the order and with the counts of a sorted vocabulary: some come thousands of times, most once."""
    words = sorted(f"{a}{b}{c}" for a in "bdgk" for b in "aeiou" for c in ("", *VOCABULARY[:20]))
    times = np.array([int(5000 / (1 + k * 37 % len(words))) + 1 for k in range(len(words))])
    spelled = spelling_bits.Spellings(pa.array([*words, "zzzz"]), np.zeros(len(words) + 1, dtype=np.int32))
    known = spelling_bits.Spellings(pa.array(words), np.zeros(len(words), dtype=np.int32))
    seen = np.zeros((len(spelling_bits.PREDICTORS), spelling_bits.SLOTS, 2), dtype=np.float32)
    spelling_bits.count(seen, known, times)
    learner = spelling_bits.Learner()
    learner.read(known, times, spelling_bits.tables(seen, own=1))
    told = spelling_bits.tables(seen, own=0)

    def chances(sums):
        return 10 ** spelling_bits.log10_chances(spelled, told, *spelling_bits.combined(sums))

    learned, share = chances(learner.sums()), times / times.sum()
    assert learned.sum() <= 1 and learned[-1] < learned[:-1].min()
    # What was learned brings the chances closer to the true shares than the first weights do.
    loss = lambda found: -(share * np.log2(found[:-1])).sum()
    assert loss(learned) < loss(chances(spelling_bits.Learner().sums()))
    assert loss(learned) < loss(np.append(share, 0)) + 0.5


def test_mix_meets_its_targets(spark):
    sources = [RANDOM.choice(["a", "b", "b", "b", "é", None]) for _ in range(3000)]
    docs = documents(spark, [prose(RANDOM.randint(0, 30)) if k % 50 else None for k in range(3000)], sources)
    plan = mixing.plan_mix(docs).toPandas()
    names = ["a", "b", "é", None]
    size = {s: sum(plan[plan["source"].isna() if s is None else plan["source"] == s]["size"]) for s in names}
    weight, target, left = dict(zip(names, (1, 2, 3, 1))), {}, sum(size.values())
    while True:  # share out, fix the sources above their cap, repeat
        free = [s for s in names if s not in target]
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > 3 * size[s]]
        if not over:
            break
        for s in over:
            target[s] = 3 * size[s]
            left -= target[s]
    target |= share
    for s in names:
        rows = plan[plan["source"].isna() if s is None else plan["source"] == s]
        assert rows["target"].iloc[0] == pytest.approx(target[s])
        assert abs(rows["taken"].sum() - target[s]) <= 30
        assert (rows["taken"] <= 3 * rows["size"]).all()
    again = mixing.plan_mix(docs.repartition(13)).toPandas()
    assert plan.sort_values("id").reset_index(drop=True).equals(again.sort_values("id").reset_index(drop=True))
    assert mixing.mix_sources(docs).count() == plan["copies"].sum()


def test_page_text():
    page = """<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body><div class="site-menu"><a href=x>Home</a>
    </div><article><header><h1>Head &amp; line</h1></header><p>First  <b>para</b>graph<br>goes&nbsp;on.<aside>Advert</aside>
    <p title="a>b">Second &lt;one&gt;.</p><form>Sign up</form></article><div id="comments"><p>Nice!</p></div><footer>(c)</footer></body>"""
    assert html_text.main_text(page) == "Head & line\n\nFirst paragraph goes on.\n\nSecond <one>."
    story = "A sentence that is long enough to be part of a story, with a few more words. "
    plain = f"<div><a href=a>Menu one</a></div><div><a href=b>Menu two</a></div><p>{story * 2}</p><p>Short.</p><p>{story}</p>"
    assert html_text.main_text(plain) == f"{(story * 2).strip()}\n\nShort.\n\n{story.strip()}"
    assert [html_text.main_text(p) for p in (None, "", "<!-- open", "<p></p>", "5 < 6")] == ["", "", "", "", "5 < 6"]


def test_page_text_keeps_every_part_of_an_article():
    text = lambda inside: html_text.main_text(f"<body><article>{inside}</article></body>")
    # Open paragraphs, items and cells end where the next one begins.
    assert text('<p class="notice">Cookie note<p>Real paragraph one.') == "Real paragraph one."
    assert text('<ul><li class="ad">Buy<ul><li>now</ul><li>An item</ul>') == "An item"
    assert text("<table><tr><td class=promo>Buy<td>Cell<tr><td>Next</table>") == "Cell\n\nNext"
    assert text('<p class="notice"><b>Note<div>Block</div>') == "Block"
    # Names that furniture and articles share.
    assert text('<div class="related-work"><p>Others <a href=a>found</a> the same before.</p></div><p>End.</p>') == "Others found the same before.\n\nEnd."
    assert text('<div class="related"> <a href=a>More news</a> <a href=b>And more</a> </div><p>End.</p>') == "End."
    formula = "<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math>"
    assert text(f"<p>So {formula} holds.</p>") == "So x=2 holds."
    # Menus between two parts of a story, on a page that marks no article.
    part, link = "A sentence that is long enough to be part of a story by itself, with quite a few more words in it.", "<div><a href=a>Link</a></div>"
    assert html_text.main_text(f"{link * 4}<p>{part}</p>{link * 4}<p>{part}</p>{link * 4}") == f"{part}\n\n{part}"


def test_page_text_of_tables(spark):
    schema = "page_id long, url string, html string, text string"
    got = html_text.extract_text(spark.createDataFrame([(1, None, None, "x"), (None, "u", "<p>Grüße</p>", "x")], schema)).collect()
    assert {tuple(r) for r in got} == {(1, None, "", 0), (None, "u", "Grüße", 5)}
    assert html_text.extract_text(spark.createDataFrame([], schema)).count() == 0


def test_token_counts_equal_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    letters = [chr(k) for k in range(1, 0x2FFF)] + list("abcdeé '!") * 300
    texts = ["".join(RANDOM.choices(letters, k=60)) for _ in range(500)]
    texts += ["", "aaaa" * 99, "It's WE'LL ΑΣ", "x<|endoftext|>y <|startoftext|>", prose(500)]
    counter = token_counts.TokenCounter(token_counts.MergeTable(token_counts.load_definition(path)))
    wanted = [len(e) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert counter.count(pa.array(texts)).tolist() == wanted


def test_repeated_lines_go_once_kept(spark):
    line = "The committee met on 12 May to discuss the new annual budget for all public schools"
    near = line.replace("12", "13").upper() + "!"
    other = prose(12)
    docs = documents(spark, [None, "", f"{other}\n{line}", f"{near}\nshort line", f"{line}\n{prose(9)}\n{line}", "short line"])
    got = {r["doc_id"]: r for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got[0]["text"] is None and got[1]["text"] == "" and got[0]["n_lines"] == 0
    assert (got[2]["text"], got[2]["n_removed"]) == (f"{other}\n{line}", 0)
    assert (got[3]["text"], got[5]["text"]) == ("short line", "short line")
    assert (got[4]["n_lines"], got[4]["n_removed"]) == (3, 2)


def test_lines_that_differ_in_their_numbers_stay(spark):
    rows = ["12 34 56 78 90", "98 76 54 32 10", "11 22 33 44 55"]
    got = line_dedup.without_repeated_lines(documents(spark, [*rows, rows[0]])).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == [*rows, ""]


def changed(line: str, n: int) -> str:
    """``line`` with ``n`` of its words replaced by others that are as long."""
    words = line.split()
    for k in RANDOM.sample(range(len(words)), n):
        words[k] = "".join(RANDOM.choice("abcdefgh") for _ in words[k])
    return " ".join(words)


@pytest.mark.parametrize("n_words, n_changed, wanted", [(10, 1, 100), (40, 2, 99), (40, 4, 94)])
def test_lines_with_changed_words_are_found(spark, n_words, n_changed, wanted):
    lines = ["".join(f"{RANDOM.choice('klmnopqrst')}{w[1:].translate(str.maketrans('0123456789', 'abcdefghij'))} " for w in prose(n_words).split()) for _ in range(100)]
    # A longer last word keeps the pairs within the similarity.
    lines = [f"{line}{'x' * 30}" for line in lines]
    pairs = [changed(line.rsplit(" ", 1)[0], n_changed) + " " + "x" * 30 for line in lines]
    got = line_dedup.without_repeated_lines(documents(spark, lines + pairs)).where("doc_id >= 100").agg(F.sum("n_removed")).first()[0]
    assert got >= wanted


def test_contained_items_match_brute_force(spark):
    items = [prose(n) for n in (3, 5, 8, 20, 60)] + [None]
    part = " ".join(items[4].split()[:52])
    texts = [*ODD_TEXTS, *(f"{prose(200)}, {t} {prose(50)}" for t in items if t), f"{prose(30)} {part}", items[3].upper().replace(" ", ",\n")]
    shingles = lambda t: {tuple(w[i : i + 5]) for w in [(t or "").lower().replace(",", " ").split()] for i in range(len(w) - 4)}
    wanted = {
        (d, i): len(shingles(t) & shingles(q)) / len(shingles(q))
        for d, t in enumerate(texts) for i, q in enumerate(items) if shingles(q) and len(shingles(t) & shingles(q)) >= 0.8 * len(shingles(q))
    }
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.contained_items(documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]): r["containment"] for r in found} == pytest.approx(wanted)
    assert decontamination.without_benchmark(documents(spark, texts), benchmark).count() == len(texts) - len({d for d, _ in wanted})


def test_severity_follows_ordered_grades(spark):
    # "mild" and "harsh" stand in for rude words.
    grade = [k % 3 for k in range(600)]
    texts = [prose(30) + ["", " mild", " mild harsh"][g] for g in grade]
    labels = spark.createDataFrame([(k, g) for k, g in enumerate(grade) if k % 2], "doc_id long, grade int")
    docs = documents(spark, [*texts, None])
    scores = toxicity.fit_severity(docs, labels, "grade").with_severity(docs).toPandas().set_index("doc_id")["severity"]
    held = [k for k in range(600) if k % 2 == 0]
    assert np.mean([round(scores[k]) == grade[k] for k in held]) > 0.95
    one = toxicity.fit_severity(docs, labels.where("grade = 1"), "grade").with_severity(docs)
    assert one.select("severity").distinct().collect()[0][0] == 1.0


@pytest.mark.parametrize(
    "job",
    [
        repeated_passages.without_repeated_passages, near_duplicates.near_duplicate_groups, line_dedup.without_repeated_lines,
        mixing.plan_mix, lambda docs: language_model.score_texts(docs, F.col("doc_id") == 2),
    ],
)
def test_empty_tables_give_empty_results(spark, job):
    assert job(documents(spark, ["x"]).where("doc_id < 0")).count() == 0


def test_severity_learns_the_true_words_from_noisy_labels(spark):
    """One text in twenty has the wrong label; rare words that mean something still count, others do not."""
    rnd = random.Random(11)
    insults = ["knurl", *[f"grim{k}" for k in range(5)]]
    texts, truth = [], []
    for k in range(2400):
        toxic = rnd.random() < 0.15
        words = prose(60).split() + [f"rare{rnd.randrange(3000)}" for _ in range(5)]
        if toxic:
            words[rnd.randrange(60)] = insults[0] if rnd.random() < 0.4 else rnd.choice(insults[1:])
        texts.append(" ".join(words))
        truth.append(int(toxic))
    labels = [(k, t ^ int(rnd.random() < 0.05)) for k, t in enumerate(truth) if k < 1600]
    docs = documents(spark, texts)
    model = toxicity.fit_severity(docs, spark.createDataFrame(labels, "doc_id long, grade int"), "grade")
    assert set(insults) <= set(model.vocabulary.vocabulary)
    assert len(model.vocabulary.vocabulary) <= len(insults) + 3
    severity = model.with_severity(docs).toPandas().set_index("doc_id")["severity"]
    right = [(severity[k] >= toxicity.TOXIC_SEVERITY) == truth[k] for k in range(1600, 2400)]
    assert np.mean(right) > 0.98


def test_labels_that_no_word_explains_give_one_severity(spark):
    docs = documents(spark, [prose(5) for _ in range(12)])
    labels = spark.createDataFrame([(k, k % 2) for k in range(12)], "doc_id long, grade int")
    scores = toxicity.fit_severity(docs, labels, "grade").with_severity(docs)
    assert [r[0] for r in scores.select("severity").distinct().collect()] == [0.5]
    nothing = toxicity.fit_severity(docs, labels.where("doc_id < 0"), "grade").with_severity(docs)
    assert [r[0] for r in nothing.select("severity").distinct().collect()] == [0.0]


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def test_edit_distance_and_its_bound():
    rnd = random.Random(1)
    pairs = [("", ""), ("", "ab"), ("ab", ""), ("ab", "ab")]
    for _ in range(400):
        a = "".join(rnd.choice("abcé ") for _ in range(rnd.randint(0, 90)))
        b = list(a) if rnd.random() < 0.6 else [rnd.choice("abcé ") for _ in range(rnd.randint(0, 90))]
        for _ in range(rnd.randint(0, 6)):
            b.insert(rnd.randint(0, len(b)), "x") if rnd.random() < 0.5 or not b else b.pop(rnd.randrange(len(b)))
        pairs.append((a, "".join(b)))
    distances = [plain_distance(a, b) for a, b in pairs]
    assert [line_dedup.edit_distance(a, b) for a, b in pairs] == distances
    counts = [line_dedup.letter_counts(pa.array(side)) for side in zip(*pairs)]
    allowed = line_dedup.edits_allowed(*counts, 0.8)
    assert all(most == int(max(map(len, pair)) * 0.2 + 1e-9) for pair, d, most in zip(pairs, distances, allowed) if d <= most or most >= 0)
    assert all(most >= 0 for pair, d, most in zip(pairs, distances, allowed) if d <= int(max(map(len, pair)) * 0.2 + 1e-9))


@pytest.mark.parametrize("block_lines", [4096, 8])
def test_repeated_lines_match_comparing_all_pairs(spark, monkeypatch, block_lines):
    """Families of lines with a few changed letters each, next to lines that share most words with them but differ too much."""
    monkeypatch.setattr(line_dedup, "BLOCK_LINES", block_lines)
    rnd, lines = random.Random(5), []
    for family in range(12):
        words = [f"{rnd.choice(VOCABULARY)}{rnd.choice('abcdef') * rnd.randint(0, 5)}" for _ in range(rnd.choice([6, 12, 25]))]
        for _ in range(rnd.choice([2, 6, 25])):
            own = list(words)
            for _ in range(rnd.randint(0, 3)):
                place = rnd.randrange(len(own))
                own[place] = own[place] + "z" if rnd.random() < 0.7 else rnd.choice(VOCABULARY)
            lines.append(" ".join(own))
    rnd.shuffle(lines)
    group = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j in range(i):
            if group[i] != group[j] and plain_distance(a, lines[j]) <= int(max(len(a), len(lines[j])) * 0.1 + 1e-9):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    wanted = [int(g != k) for k, g in enumerate(group)]
    got = line_dedup.without_repeated_lines(documents(spark, lines)).orderBy("doc_id").collect()
    assert all(r["n_removed"] <= w for r, w in zip(got, wanted))
    assert sum(r["n_removed"] for r in got) >= 0.95 * sum(wanted) > 50
