"""Operators that compare texts with one another, against brute force on small made-up tables."""

from __future__ import annotations

import hashlib
import random

import pytest

from tidemark.llm import chat_format, exact_dedup, line_dedup, ngram_join, quality_rules
from tidemark.llm.components import components

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, id string, label int"  # the last two clash with names used inside


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies in every degree, a large group of them, and odd rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    out = [None, "", " \n ", "One two", "one two", "one two three four five", "É a", "é a", "the\nthe\nthe"]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice((12, 60, 200)))
        out += [" ".join(base)] * 2
        for changes in (1, 2, 4, 9):
            copy = base.copy()
            for at in rng.sample(range(len(copy)), changes):
                copy[at] = f"new{rng.random()}"
            out.append(" ".join(copy[:8]) + "\n" + " ".join(copy[8:]))
    base = rng.choices(words, k=80)
    for i in range(60):
        out.append(" ".join(base[: i % 80] + [f"edit{i}"] + base[i % 80 + 1 :]))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)


def _roots(n, links):
    root = list(range(n))
    for a, b in links:
        while root[a] != a:
            a = root[a]
        while root[b] != b:
            b = root[b]
        root[max(a, b)] = min(a, b)
    for i in range(n):
        root[i] = root[root[i]]
    return root


def test_near_duplicates_lose_no_link(docs, texts):
    sets = []
    for t in texts:
        w = (t or "").translate(FOLD).split()
        sets.append(frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset())
    links = {i: {sets[j] for j in range(len(sets)) if sets[i] and sets[j] != sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in range(len(sets))}
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and (sets[i] == sets[j] or sets[j] in links[i])]
    root = _roots(len(sets), sorted(pairs))
    got = {r.id: (r.group_id, r.n_links) for r in ngram_join.similar_groups(docs).collect()}
    assert got == {i: (root[i], len(links[i])) for i in range(len(sets))}


def test_links_do_not_depend_on_how_groups_are_cut(docs, monkeypatch):
    """Blocks far smaller than the largest group: its rows meet in several tasks."""
    whole = sorted(map(tuple, ngram_join.similar_groups(docs).collect()))
    monkeypatch.setattr(ngram_join, "BLOCK", 16)
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", 3000)
    assert sorted(map(tuple, ngram_join.similar_groups(docs).collect())) == whole


def test_repeated_lines_equal_brute_force(docs, texts):
    seen, want = [], set()
    for i, t in enumerate(texts):
        for k, line in enumerate((t or "").split("\n")):
            if words := frozenset(line.split()):
                if any(len(words & s) >= 0.8 * len(words | s) - 1e-9 for s in seen):
                    want.add((i, k))
                seen.append(words)
    assert {(r.doc_id, r.line) for r in line_dedup.repeated_lines(docs).collect()} == want
    cleaned = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert len(cleaned) == len(texts) and cleaned[0].text is None and cleaned[8].text == "the" and cleaned[8].n_removed == 2


def test_long_lines_without_a_match_are_seldom_compared(spark, monkeypatch):
    draw = random.Random(5)  # made-up lines that share about a tenth of their words
    rows = [(i, " ".join(f"w{w}" for w in draw.sample(range(1500), 150))) for i in range(60)]
    compared, verified = [], line_dedup._verified

    def counted(docs, lines, pairs, *rest):
        compared.append(pairs.count())
        return verified(docs, lines, pairs, *rest)

    monkeypatch.setattr(line_dedup, "_verified", counted)
    assert line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0
    assert compared[-1] < 60 * 59 / 2 / 10


def test_large_groups_of_near_copies_are_compared_once_a_line(spark, monkeypatch):
    draw = random.Random(8)  # made-up lines: near copies of one another, each with two words of its own
    base = [f"w{i}" for i in range(40)]
    rows = []
    for i in range(300):
        line = base.copy()
        for at in draw.sample(range(40), 2):
            line[at] = f"own{i}x{at}"
        rows.append((i, " ".join(line)))
    compared, matches = [], line_dedup._matches

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return matches(pairs, *rest)

    monkeypatch.setattr(line_dedup, "_matches", counted)
    assert line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).count() == 299
    assert sum(compared) < 3 * len(rows)


def test_exact_copies(docs, texts):
    folded = [(t or "").translate(FOLD) for t in texts]
    got = {r.id: (r.keep_id, r.group_size) for r in exact_dedup.find_copies(docs.drop("id")).collect()}
    groups = {t: [i for i, x in enumerate(folded) if x == t] for t in folded}
    assert got == {i: (max(g), len(g)) for t, g in groups.items() if len(g) > 1 for i in g}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert ngram_join.similar_groups(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert exact_dedup.find_copies(none).count() == 0


def test_components_of_a_long_chain(spark, tmp_path):
    edges = [(i, i + 1) for i in range(0, 200)] + [(500, 501), (900, 900)]
    random.Random(2).shuffle(edges)
    got = {r.node: r.label for r in components(spark.createDataFrame(edges, "a long, b long"), str(tmp_path / "c")).collect()}
    assert got == {i: 0 for i in range(201)} | {500: 500, 501: 500}


def test_quality_limits_follow_the_group(spark):
    clean = "some plain words of about the same length as all others in this text go on here and there "
    marks = " ".join(f"#{i}$$" for i in range(18))
    rows = [(i, f"{clean} w{i} v{i} u{i}", "en", "a") for i in range(300)] + [(i, clean + marks, "en", "b") for i in range(300, 600)]
    rows += [(600, clean + marks, "en", "a"), (601, None, None, None), (602, clean + " more in the end", None, "new")]
    judged = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in judged.where("not kept").collect()} == {600, 601}


def test_quality_limits_hold_in_a_group_with_much_junk(spark):
    """Made-up texts; two in five of the source are full of symbols."""
    clean = "some plain words of about the same length as all others in this text go on here and there "
    marks = " ".join(f"#{i}$$" for i in range(18))
    rows = [(i, f"{clean} w{i} v{i} u{i}" + (marks if i % 5 < 2 else ""), "en", "a") for i in range(500)]
    judged = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in judged.where("kept").collect()} == {i for i in range(500) if i % 5 >= 2}


def test_quality_limits_follow_the_style_of_a_source(spark):
    """Made-up sources of short and of long words; two in five of each are written in the other's style."""
    rng = random.Random(3)

    def text(letters: int, words: int = 300, known: int = 5000) -> str:
        return " ".join(f"{rng.randrange(known):0{letters}d}" for _ in range(words))

    rows = [(i, text(9 if (i % 5 < 2) != (i % 2 > 0) else 4), "en", "ab"[i % 2]) for i in range(600)]
    rows += [(1000 + i, text(4, known=12), "en", "a") for i in range(40)]  # few different words, in ever new order
    rows += [(2000 + i, text(4, words=20), "en", "a") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules.judge(docs).where("kept").collect()}
    assert kept == {i for i in range(600) if i % 5 >= 2} | set(range(2000, 2040))


def test_chat_reads_back(spark):
    """Made-up turns that hold the template's own control strings."""
    turns = [("user", r"\### <|end|>\n"), ("assistant", "<\\1|<|assistant|>\n\\0"), ("end", "<|"), ("a|b", ""), (None, None), ("assistant", "x<")]
    rows = spark.createDataFrame([(1, i, *t) for i, t in enumerate(turns)] + [(2, None, "user", "a")], "conv_id long, turn int, role string, text string")
    formatted = chat_format.format_chat(chat_format.gather_turns(rows)).select("conv_id", "segments", chat_format.formatted_text().alias("t"))
    back = {r.conv_id: r.turns for r in formatted.selectExpr("*").select("conv_id", chat_format.read_turns(formatted["t"]).alias("turns")).collect()}
    assert [(t.role, t.text) for t in back[1]] == [(a or "", b or "") for a, b in turns] and len(back[2]) == 1
    digest = {r.conv_id: r for r in chat_format.chat_digests(rows).collect()}[1]
    loss = turns[1][1] + turns[5][1]
    assert (digest.loss_chars, digest.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_nested_fields_keep_the_layout(spark):
    """Made-up records whose turns or fields hold further objects and lists."""
    records = [
        '{"messages": [{"role": "human", "content": "q", "tool_calls": [{"text": {"a": [1]}}]}, {"role": "gpt", "content": "a"}]}',
        '{"prompt": "q", "completion": "a", "meta": {"input": "x", "l": [{"answer": 1}]}}',
    ]
    rows = spark.createDataFrame(list(enumerate(records)), "i int, record string")
    got = [r.turns and [tuple(t) for t in r.turns] for r in chat_format.canonical_turns(rows).orderBy("i").collect()]
    assert got == [[("user", "q"), ("assistant", "a")]] * 2


def test_digests_use_the_names_of_roles(spark):
    """Made-up turns under another layout's role names."""
    rows = spark.createDataFrame([(1, 0, "human", "q"), (1, 1, "gpt", "answer")], "conv_id long, turn int, role string, text string")
    assert [r.loss_chars for r in chat_format.chat_digests(rows).collect()] == [6]


def test_layouts_are_told_apart(spark):
    """Made-up records in five layouts, and three that have none."""
    records = [
        '{"id": 1, "messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": null}]}',
        '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}',
        '{"prompt": "q", "completion": "a", "meta": {"x": 1}}',
        '{"instruction": "do", "input": "this", "output": "ok"}',
        '{"question": "q", "answer": "a"}',
        "no json", "[1]", None,
    ]
    rows = spark.createDataFrame(list(enumerate(records)), "i int, record string")
    got = [r.turns and [tuple(t) for t in r.turns] for r in chat_format.canonical_turns(rows).orderBy("i").collect()]
    pair = [("user", "q"), ("assistant", "a")]
    assert got == [[("user", "q"), ("assistant", "")], pair, pair, [("user", "do\n\nthis"), ("assistant", "ok")], pair, None, None, None]
