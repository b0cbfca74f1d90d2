"""Similarity join, line dedup and decontamination against direct comparison of small made-up texts."""

from __future__ import annotations

import random

import pytest

from critgrid.llm import decontamination, jaccard_join, line_dedup


def components_directly(texts: dict[int, str | None], percent: int, size: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc, text in texts.items():
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    label = {doc: doc for doc in texts}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {doc: (len(sets[doc]), label[doc]) for doc in texts}


@pytest.mark.parametrize(("percent", "size"), [(90, 3), (80, 5)])
def test_links_equal_comparing_all_pairs(spark, percent, size):
    rng, texts = random.Random(percent), {}
    for _ in range(30):
        base = rng.choices([f"w{i}" for i in range(60)], k=rng.choice([1, 3, 10, 12, 20, 30, 60, 200]))
        for _ in range(rng.choice([1, 2, 8])):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = rng.choice(["W1", "w2", "new"])
            texts[len(texts)] = rng.choice([" ", "\n"]).join(words)
    texts |= {900: None, 901: "", 902: " \n"}
    rows = [(doc, text, "clash") for doc, text in texts.items()] + [(0, texts[0], "clash"), (None, "w1 w2", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    got = jaccard_join.link_similar(docs, percent, size).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == components_directly(texts, percent, size)
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def test_links_of_long_texts_and_of_blocks_over_many_batches(spark):
    """Long texts whose sketches have unlike lengths, others that share a long passage only, and near copies read a few rows at a time."""
    rng, texts = random.Random(7), {}
    words = lambda k: rng.choices([f"u{i}" for i in range(5000)], k=k)
    for length in (500, 1015, 2040):
        base = words(length)
        for _ in range(12):
            copy = base + words(rng.randrange(40))
            copy[rng.randrange(length)] = "new"
            texts[len(texts)] = " ".join(copy)
    passage = words(300)
    texts |= {100 + i: " ".join(passage + words(300)) for i in range(12)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "5")
    try:
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_similar(docs, 90, 3).collect()}
    finally:
        spark.conf.set(setting, before)
    assert got == components_directly(texts, 90, 3)
    assert len({label for _, label in got.values()}) == 3 + 12


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert jaccard_join.link_similar(docs).count() == 0
    assert line_dedup.drop_recurring_lines(docs).count() == 0
    assert decontamination.find_leaks(docs, items).count() == 0


def test_recurring_lines_stay_once(spark):
    rng = random.Random(4)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(15))
    footer = lambda number: f"Page {number} printed by the archive of our town"
    copied = "\n".join(prose() for _ in range(6))
    rows = [(i, f"{prose()}\n{footer(i)}\n{prose()}", "x") for i in range(8)] + [(20, copied, "x"), (21, copied, "x"), (30, None, "x"), (31, "", "x"), (32, "one line", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, dropped_lines string")
    got = {r.doc_id: r for r in line_dedup.drop_recurring_lines(docs).collect()}
    texts = {doc: text for doc, text, _ in rows}
    assert [got[i].dropped_lines for i in range(8)] == [0] + [1] * 7
    assert all(got[i].text == "\n".join(texts[i].split("\n")[::2]) for i in range(1, 8))
    assert all(got[i].text == texts[i] for i in (0, 20, 21, 30, 31, 32))


def test_leaks_with_an_edit_and_no_others(spark):
    rng = random.Random(5)
    words = lambda k: rng.choices([f"v{i}" for i in range(3000)], k=k)
    items = {i: words(k) for i, k in enumerate((12, 30, 45, 70, 500))}
    rows, want = [(99, " ".join(words(400)), 1), (98, None, 1), (97, "", 1)], set()
    for i, item in items.items():
        edited = list(item)
        if len(item) >= 30:
            edited[len(item) // 3] = "changed"
        text = " ".join(words(50) + [w.upper() + "," for w in edited] + words(9000 if i == 1 else 20))
        rows += [(i, text, 1), (i, text, 1)]
        want.add((i, i))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(50, None), (51, "v1 v2"), (0, " ".join(items[0]))], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
    assert all(abs(r.first_word - 50) <= 2 for r in found)
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()) == [97, 98, 99]


def test_passages_in_unlike_documents_go_however_often_copied(spark):
    rng = random.Random(8)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(15))
    body, passage, thrice = [prose() for _ in range(9)], [prose() for _ in range(3)], prose()
    rows = []
    for i in range(40):
        # Made-up near copies: one word differs in each.
        copy = list(body)
        copy[i % 9] = copy[i % 9].replace(copy[i % 9].split()[7], f"edit{'abcdefgh'[i % 8]}{'xyzuvw'[i // 8]}")
        rows.append((i, "\n".join([*copy, *passage])))
    rows += [(100 + i, "\n".join([prose(), prose(), prose(), prose(), *passage])) for i in range(2)]
    rows += [(200 + i, "\n".join([thrice, prose(), thrice, prose(), prose(), prose(), prose(), thrice, prose(), prose()])) for i in range(2)]
    got = {r.doc_id: r.dropped_lines for r in line_dedup.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {0: 0} | {i: 3 for i in [*range(1, 40), 100, 101]} | {200: 2, 201: 3}


def leaks_directly(text: list[str], item: list[str]) -> bool:
    """Whether some stretch of the text, four words longer than the item, has 80 % of its five-word shingles."""
    shingles = lambda words: {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
    known = shingles(item)
    return any(len(known & shingles(text[i : i + len(item) + 4])) >= 0.8 * len(known) for i in range(len(text)))


def test_leaks_with_edits_in_both_halves_equal_direct_comparison():
    rng = random.Random(6)
    words = lambda k: rng.choices([f"v{i}" for i in range(3000)], k=k)
    items = [words(rng.choice([24, 40, 55, 100])) for _ in range(150)]
    texts = []
    for number, item in enumerate(items):
        edited, half = list(item), len(item) // 2
        # Made-up edits: the first and last word, or some words in each half.
        for place in (0, -1) if number % 3 == 0 else [rng.randrange(half) + side for side in (0, half) for _ in range(number % 3)]:
            edited[place] = "changed"
        texts.append(words(rng.randrange(40)) + edited + words(20))
    index = decontamination.BenchmarkIndex([(i, " ".join(item)) for i, item in enumerate(items)])
    found = index.search([" ".join(text) for text in texts])
    want = [{number} if leaks_directly(text, items[number]) else set() for number, text in enumerate(texts)]
    assert [set(leaked) for leaked in found] == want
    assert 50 < sum(map(len, want)) < 150


def test_short_items_and_scripts_without_blanks():
    items = ["What is 2+2?", "Who? Me.", "水の沸点は何度ですか。", "ประเทศไทยมีกี่จังหวัด", "中国的首都是哪里", "最长的河?"]
    texts = {
        "Quiz\nQuestion: what is 2+2? Answer: 4": {0}, "Ask what is 2+2 or more.": set(), "So: who? me.": {1}, "who? me too.": set(),
        "次の問い。水の沸点は何度ですか。百度です。": {2}, "ตอบว่าประเทศไทยมีกี่จังหวัดครับ": {3}, "请问中国的首都是哪里呢": {4}, "问题:最长的河?长江。": {5}, "他说最长的河很美": set(), "": set(),
    }
    index = decontamination.BenchmarkIndex(list(enumerate(items)))
    assert [{index.ids[number] for number in leaked} for leaked in index.search(list(texts))] == list(texts.values())
