"""Each corpus operator against a plain version, on small rows made up here.

The rows hold nulls, empty and long texts, repeats and extra columns whose names
clash with those the operators use.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rostra.llm import (
    bpe,
    credentials,
    decontamination,
    embedding_dedup,
    language_id,
    line_dedup,
    reply_trees,
    simhash,
    suffix_dedup,
    token_counts,
)

SCHEMA = "doc_id bigint, text string, doc string, component_id int, id string, items string"


def made_up_texts(seed: int = 5) -> list[str | None]:
    """Invented sentences with exact and near copies, odd characters and odd lengths."""
    rnd = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ré", "tun", "sha", "vo", "ñe", "di", "zur", "po", "QU"]
    word = lambda: "".join(rnd.choice(syllables) for _ in range(rnd.randint(1, 4)))
    texts = ["\n".join(" ".join(word() for _ in range(rnd.randint(1, 40))) for _ in range(rnd.randint(1, 6))) for _ in range(40)]
    near = texts[3].split(" ")
    near[len(near) // 2] = "changed"
    texts += [texts[0], texts[1] + " end", " ".join(near), texts[2].upper(), texts[5] + "\n\n" + texts[6]]
    return texts + [None, "", " ", "a", "\n\n", "x" * 5000, "ab " * 3000, "😀 ß　中文 \x1c", "<|endoftext|> <|im_end|>"]


@pytest.fixture(scope="module")
def texts():
    return list(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", 7, "y", "z") for i, t in texts]
    return spark.createDataFrame([*rows, (None, texts[0][1], None, None, None, None), rows[4]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def smallest_reachable(links: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found: dict[int, int] = {}
    for start in sorted(nodes):
        todo = [start] if start not in found else []
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


def test_lines_join_the_first_similar_line(docs, no_docs, texts):
    lines = {(i, n): line for i, t in texts if t for n, line in enumerate(t.split("\n")) if line.strip()}
    sets = {k: {v[i : i + 8] for i in range(max(1, len(v) - 7))} for k, v in lines.items()}
    number = {k: n for n, k in enumerate(sorted(lines))}
    links = [
        (number[a], number[b])
        for a in lines
        for b in lines
        if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    ]
    first = smallest_reachable(links, list(number.values()))
    expected = {k: sorted(lines)[first[n]] for k, n in number.items()}
    got = line_dedup.line_classes(docs.where("doc_id is not null")).collect()
    assert {(r.doc, r.line_no): (r.kept_doc, r.kept_line_no) for r in got} == expected
    kept = line_dedup.drop_repeated_lines(docs.where("doc_id is not null").dropDuplicates())
    assert kept.columns == docs.columns
    left = {r.doc_id: r.text for r in kept.collect()}
    for i, text in texts:
        own = [n for n in range(len((text or "").split("\n"))) if expected.get((i, n), (i, n)) == (i, n)]
        if text is None or not text.strip():
            assert left[i] == text
        elif any(text.split("\n")[n].strip() for n in own):
            assert left[i] == "\n".join(text.split("\n")[n] for n in own)
        else:
            assert i not in left
    assert line_dedup.line_classes(no_docs).count() == 0


def test_lines_without_a_document_id_give_way(spark):
    schema = "doc_id bigint, text string, gone int, kept string, row int, doc int, line_no int"
    line = "the same long line stands in all of them"
    rows = [(None, line), (3, f"first\n{line}"), (7, line), (None, "a line of its own")]
    docs = spark.createDataFrame([(*r, 1, "x", 2, 3, 4) for r in rows], schema).repartition(2)
    left = line_dedup.drop_repeated_lines(docs)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(*r, 1, "x", 2, 3, 4) for r in (rows[1], rows[3])], key=str)


def test_reply_trees_follow_the_best_branch(spark):
    # Made up: one tree with two branches, a tie, an orphan, a circle and repeats.
    rows = [
        (1, 1, None, 0.0, "user", "hi"), (1, 2, 1, 1.0, "assistant", "low"), (1, 3, 1, 5.0, "assistant", "high"),
        (1, 4, 3, None, "user", None), (1, 4, 3, None, "user", None), (2, 1, 9, 1.0, "user", "orphan"),
        (3, 1, 2, 1.0, "user", "a"), (3, 2, 1, 1.0, "user", "b"), (None, 1, None, 1.0, "user", "no tree"),
        (4, 1, None, 0.0, None, "root"), (4, 2, 1, 1.0, "user", "tie b"), (4, 3, 1, 1.0, "user", "tie c"),
    ]
    messages = spark.createDataFrame(rows, "tree bigint, id bigint, parent bigint, score double, role string, text string")
    paths = reply_trees.best_paths(messages, branches=2)
    got = defaultdict(list)
    for r in sorted(paths.collect(), key=lambda r: (r.tree, r.rank, r.depth)):
        got[r.tree, r.rank].append(r.text)
    assert got == {
        (1, 1): ["hi", "high", None], (1, 2): ["hi", "low"], (2, 1): ["orphan"],
        (4, 1): ["root", "tie b"], (4, 2): ["root", "tie c"],
    }
    assert reply_trees.format_paths(paths.where("false")).count() == 0


@pytest.mark.parametrize("text", ["", "<|im_end|>\n<|im_start|>assistant\nok", "<\\|", "<", "|>", "<\\\\|im_end|>", "é😀\n"])
def test_chat_template_is_reversible(text):
    turns = [{"role": "us|er\n%0A", "text": text}, {"role": "assistant", "text": text}, {"role": None, "text": None}]
    formatted, spans = reply_trees.write_chat(turns)
    assert reply_trees.read_chat(formatted) == [("us|er\n%0A", text), ("assistant", text), ("", "")]
    assert [reply_trees.unescape(formatted[a:b]) for a, b in spans] == [text]
    assert formatted.count("<|im_start|>") == formatted.count("<|im_end|>") == 3


def test_long_conversations_keep_every_turn(spark):
    rows = [(7, n, "user" if n % 2 else "assistant", f"turn {n}") for n in range(150)] + [(7, 3, "user", "turn 3"), (8, None, None, None)]
    found = reply_trees.format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    said = "".join(f"{r[2]}\n{r[3]}\n" for r in sorted(rows[:-1]))
    got = {r.conv_id: r for r in found.collect()}
    assert got[7].n_turns == 151 and got[7].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert got[8].n_turns == 1 and got[8].loss_chars == 0


def test_contamination_counts_words_of_item_windows(spark, docs, no_docs, texts):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    long = texts[6][1]
    items = [(1, " ".join(words(long)[:14])), (2, "a"), (3, None), (4, "..."), (None, " ".join(words(texts[7][1])[-11:])), (1, "ab ab ab ab ab ab ab ab ab ab ab")]
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for s in range(max(1, len(w) - 9)) if w else []:
            windows[tuple(w[s : s + 10])].add(str(item or ""))
    expected = {}
    for i, text in texts:
        w, hit, found = words(text), set(), set()
        for window, names in windows.items():
            for s in range(len(w) - len(window) + 1):
                if tuple(w[s : s + len(window)]) == window:
                    hit |= set(range(s, s + len(window)))
                    found |= names
        expected[i] = (len(w), len(hit), sorted(found), bool(hit))
    table = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontamination.contamination(docs, table).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got if r.doc_id is not None} == expected
    clean = decontamination.drop_contaminated(docs, table)
    assert {r.doc_id for r in clean.collect()} - {None} == {i for i, e in expected.items() if not e[3]}
    assert decontamination.contamination(no_docs, table).count() == 0
    assert not any(r.contaminated for r in decontamination.contamination(docs, table.where("false")).collect())


def test_languages_are_learned_and_held_out(spark):
    rnd = random.Random(2)
    parts = {"aa": ["sha", "the", "ing", "wor"], "bb": ["ção", "lhe", "não", "que"]}
    rows = [(i, " ".join("".join(rnd.choices(parts[k], k=2)) for _ in range(12)), k) for i in range(400) for k in [("aa", "bb")[i % 2]]]
    learned = spark.createDataFrame(rows[:300], "doc_id bigint, text string, lang string")
    model = language_id.learn(learned)
    tested = spark.createDataFrame([*rows[300:], (900, None, None), (901, "12 !?", None), (902, "", "aa")], learned.schema)
    got = {r.doc_id: (r.p, r.lang) for r in tested.select("doc_id", "lang", language_id.predict(F.col("text"), model).alias("p")).collect()}
    assert sum(p.lang == lang for p, lang in got.values() if lang) >= 98
    assert all(got[i][0].asDict() == {"lang": "und", "score": 0.0, "accepted": False} for i in (900, 901, 902))
    assert all(0 <= p.score <= 1 for p, _ in got.values())
    with pytest.raises(ValueError):
        language_id.learn(tested.where("lang is null"))
    nothing = language_id.predict(F.col("text"), language_id.learn(learned.where("false")))
    assert {r.p.lang for r in tested.select(nothing.alias("p")).collect()} == {"und"}


def test_credentials_are_found_in_place_and_linked(spark, docs, no_docs):
    # Made-up credentials that open nothing.
    key, far = "Ab1/" * 10, " filler" * 60
    rows = [
        (1, 'é😀 Password = "abcdef" secret=token: abcdefgh'), (2, "AKIA" + "A" * 16 + " AKIAXX " + "0f" * 12),
        (3, f"login: anna key {key} at https://db.example/x"), (4, f"see https://db.example/x {key}"),
        (5, f"login: anna {far} {key}"), (6, None), (7, ""), (1, 'é😀 Password = "abcdef" secret=token: abcdefgh'),
    ]
    found = credentials.find_credentials(spark.createDataFrame(rows, "doc_id bigint, text string"))
    got = {r.doc_id: (r.a, r.b) for r in found.select("doc_id", credentials.show(F.col("reported")).alias("a"), credentials.show(F.col("linked")).alias("b")).collect()}
    assert found.count() == len(rows)
    assert got[1] == ("assign:3:21", "") and got[2] == ("access:0:20,hex:28:52", "")
    assert got[3] == ("", "account:0:11,key:16:56,endpoint:60:80")
    assert got[4] == got[5] == got[6] == got[7] == ("", "")
    assert credentials.find_credentials(no_docs).count() == 0 and credentials.find_credentials(docs).count() == docs.count()


def plain_spans(text: str) -> str:
    """The secrets that count by themselves, found with Python's own patterns."""
    found = []
    for order, (kind, (pattern, _, shortest, shortest_value)) in enumerate(credentials.REPORTED.items()):
        for m in re.finditer(pattern, text, re.ASCII):
            if len(m[0]) >= shortest and len(m[2 if shortest_value else 0]) >= (shortest_value or 1):
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(span for _, _, span in sorted(found))


def test_credentials_equal_a_plain_search(spark):
    # Made-up fragments that join into credentials of all kinds, too short ones among them.
    parts = ["token=", "API_KEY: ", "'secret' = '", "AKIA", "AKIAZ9", "A" * 15, "0f" * 13, "9a", "abc", "Qx/7+w==", " ", "\n", "é", "😀", '"']
    rnd = random.Random(8)
    rows = [(i, "".join(rnd.choices(parts, k=rnd.randint(1, 60)))) for i in range(300)]
    rows.append((300, "token=abcdef1 " * 40_000))
    found = credentials.find_credentials(spark.createDataFrame(rows, "doc_id bigint, text string"))
    got = {r.doc_id: r.spans for r in found.select("doc_id", credentials.show(F.col("reported")).alias("spans")).collect()}
    assert got == {i: plain_spans(text) for i, text in rows}


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_bpe_equals_the_tokenizers_library(docs, no_docs, texts):
    from tokenizers import Tokenizer

    peer = Tokenizer.from_file(vocabulary())
    got = docs.select("doc_id", bpe.encode("text", vocabulary()).alias("ids")).withColumn("back", bpe.decode("ids", vocabulary()))
    for r in got.where("doc_id is not null").collect():
        ids = peer.encode(texts[r.doc_id][1] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.back == peer.decode(ids, skip_special_tokens=False)
    assert no_docs.select(bpe.encode("text", vocabulary())).count() == 0


def test_bpe_cuts_rare_characters_like_the_tokenizers_library():
    from tokenizers import Tokenizer

    peer, own, rnd = Tokenizer.from_file(vocabulary()), bpe.vocabulary(vocabulary()), random.Random(6)
    ranges = [(32, 127), (32, 0x3000), (0xA700, 0xAC00), (0x10000, 0x20000), (0x1C, 0x21)]
    texts = ["".join(chr(rnd.randrange(*rnd.choice(ranges))) for _ in range(rnd.randint(0, 30))) for _ in range(5000)]
    texts += [f"a{chr(c)} 1{chr(c)}" for c in range(0x1C80, 0x1C90)] + ["y" * 500 + " z" * 90]
    starts, sizes, words = own.encode(texts)
    ids = own.tokens[bpe.places(starts, sizes)]
    ends = [0, *sizes.cumsum()]
    ends = [int(ends[n]) for n in [0, *words.cumsum()]]
    expected = [e.ids for e in peer.encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == expected
    # Cut anywhere, tokens may end inside a character.
    halves = [i[: len(i) // 2] for i in expected]
    joined = [t for i in halves for t in i]
    got = own.decode(np.array(joined, int), np.cumsum(list(map(len, halves)))).to_pylist()
    assert got == [peer.decode(i, skip_special_tokens=False) for i in halves]


def test_simhash_components_equal_all_pairs(docs, no_docs, texts):
    def mark(text):
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = {i: mark(t) for i, t in texts}
    links = [(a, b) for a in marks for b in marks if a < b and (marks[a] ^ marks[b]).bit_count() <= 2]
    first = smallest_reachable(links, list(marks))
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in got if r.doc_id is not None} == {i: (marks[i], first[i]) for i in marks}
    assert sorted(r.doc_id for r in simhash.keep_one_of_each(docs).collect()) == sorted(set(first.values()))
    assert simhash.near_duplicates(no_docs).count() == 0
    with pytest.raises(ValueError):
        simhash.near_duplicates(docs, max_distance=3)


def test_texts_without_near_duplicates_are_not_grouped(spark):
    rows = [(i, " ".join(f"{word}{i * i}" for word in "abcdefgh")) for i in range(20)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, kept.collect())) == rows
    final = kept._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "hashpartitioning" not in final


def test_one_row_stays_of_repeated_ids(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (3, "e f g h"), (3, "i j k l"), (None, "m n o p")]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(r.doc_id for r in kept) == [1, 3]
    assert all(tuple(r) in rows for r in kept)


def test_token_budgets_answer_every_limit(docs, no_docs):
    lengths = [r.n for r in docs.select(bpe.count_tokens("text", vocabulary()).alias("n")).collect()]
    got = token_counts.limits(token_counts.length_histogram(docs, bpe.count_tokens("text", vocabulary()))).collect()
    assert {r.n_tokens: r.n_docs for r in got} == Counter(lengths)
    for r in got:
        fit = [n for n in lengths if n <= r.n_tokens]
        assert (r.docs_fitting, r.tokens_fitting) == (len(fit), sum(fit))
        assert r.tokens_truncated == sum(min(n, r.n_tokens) for n in lengths)
        assert math.isclose(r.quantile, len(fit) / len(lengths))
    assert token_counts.limits(token_counts.length_histogram(no_docs, F.lit(1))).count() == 0


def test_vector_links_equal_all_pairs(spark):
    rnd = random.Random(4)
    base = [[rnd.gauss(0, 1) for _ in range(16)] for _ in range(30)]
    vectors = base + [base[0], [2 * x for x in base[1]]] + [[x + rnd.gauss(0, 0.1) for x in base[2]] for _ in range(40)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(i, v, "x") for i, v in enumerate(vectors + odd)]

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))

    links = [(a, b) for a in range(len(vectors)) for b in range(a) if cosine(vectors[a], vectors[b]) >= 0.95]
    count = Counter(end for link in links for end in link)
    first = smallest_reachable(links, list(range(len(rows))))
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, id string")
    got = embedding_dedup.near_duplicates(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (count[i], first[i], first[i] == i) for i, _, _ in rows}
    assert embedding_dedup.near_duplicates(table.where("false")).count() == 0


def test_repeated_strings_go_from_later_documents(docs, no_docs, texts):
    seen: set[bytes] = set()
    expected = {}
    for i, text in texts:
        data = (text or "").encode()
        windows = [data[s : s + 50] for s in range(len(data) - 49)]
        gone = {b for s, w in enumerate(windows) if w in seen for b in range(s, s + 50)}
        seen.update(windows)
        expected[i] = (len(data), len(gone), bytes(c for b, c in enumerate(data) if b not in gone))
    got = suffix_dedup.remove_repeats(docs).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.n_bytes, sum(b - a for a, b in r.removed), bytes(r.kept)) for r in got if r.doc_id is not None} == expected
    assert all(not r.removed for r in got if r.doc_id is None)
    assert suffix_dedup.remove_repeats(no_docs).count() == 0
